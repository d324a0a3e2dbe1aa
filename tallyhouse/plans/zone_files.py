"""Load, validate and upsert a manually edited zone CSV file."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.trip_table import restate_zones
from tallyhouse.jobs.trips import store_clean_trips
from tallyhouse.jobs.zones import create_zone_lookup, merge_zone_file
from tallyhouse.plans.trip_inputs import WITH_VALID_SQL
from tallyhouse.sources.tables import TRIPS, ZONE_LINES, ZONES
from tallyhouse.sources.workspace import new_scratch_dir
from tallyhouse.trips.zones import find_key_violations, parse_zone_lines


def zone_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone file with an explicit schema, keeping partially malformed lines.

    The file is edited by hand, so an invalid id or a missing field becomes null instead of failing the
    load. ``line_id`` identifies the source line.
    """
    return parse_zone_lines(ZONE_LINES.read(spark, data_dir))


ZONE_CSV_LOAD_SQL = """
WITH filled AS (
    SELECT * FROM zone_lines WHERE trim(line, ' ') <> ''
), split AS (
    SELECT line_id, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
                     FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM filled
    WHERE line_id > (SELECT min(line_id) FROM filled)
)
SELECT line_id, if(regexp_full_match(fields[1], '[+-]?[0-9]+'), try_cast(fields[1] AS INT), NULL) AS locationid,
       fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
FROM split
"""


def zone_csv_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and invalid ids in the zone file before a join duplicates or drops trips.

    Each violation includes the first and last line where it occurs. A valid file returns no rows.
    """
    return find_key_violations(zone_csv_load(spark, data_dir))


ZONE_CSV_KEY_CHECK_SQL = f"""
SELECT locationid, if(locationid IS NULL, 'unusable', 'repeated') AS problem, count(*) AS num_lines,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM ({ZONE_CSV_LOAD_SQL})
GROUP BY locationid
HAVING locationid IS NULL OR count(*) > 1
"""


def zone_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the zone lookup table, then upsert the changed and new zones from the zone file.

    The last line for each id replaces the entire row, including nulls. Lines without an id are ignored
    and no zone is deleted.
    """
    table_path = new_scratch_dir(spark, "zone-lookup")
    create_zone_lookup(spark, ZONES.location(data_dir), table_path)
    return merge_zone_file(spark, ZONE_LINES.location(data_dir), table_path)


ZONE_LOOKUP_UPSERT_SQL = f"""
SELECT locationid, borough, zone, service_zone
FROM (FROM ({ZONE_CSV_LOAD_SQL}) UNION ALL BY NAME FROM zones)
WHERE locationid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY line_id DESC NULLS LAST) = 1
"""


def zone_revision_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trips, apply the revised zone file, and report trips and revenue by old and new borough.

    Only borough partitions that contain or receive a changed trip are rewritten. Trips whose borough is unchanged
    are also reported, so the totals cover all valid trips.
    """
    table_path = new_scratch_dir(spark, "restated-trips")
    store_clean_trips(
        spark, TRIPS.location(data_dir), ZONES.location(data_dir), table_path
    )
    return restate_zones(spark, table_path, ZONE_LINES.location(data_dir))


ZONE_REVISION_RESTATEMENT_JOB_SQL = f"""{WITH_VALID_SQL}
SELECT coalesce(zones.borough, 'Unknown') AS old_borough, coalesce(revised.borough, 'Unknown') AS new_borough,
       count(*) AS num_trips,
       count(*) FILTER (coalesce(zones.zone, 'Unknown') <> coalesce(revised.zone, 'Unknown')) AS renamed_trips,
       sum(total_amount) AS total_revenue
FROM valid
LEFT JOIN zones ON pulocationid = zones.locationid
LEFT JOIN ({ZONE_LOOKUP_UPSERT_SQL}) AS revised ON pulocationid = revised.locationid
GROUP BY ALL
"""
