"""Remove lines that many documents share, such as menus and licence notices. Built-in functions only.

Only the hashes of lines are sorted. What comes back is a small bitmap for each document, which can be
stored beside the corpus and applied whenever the text is read.

A bitmap has one bit for each line, set if the line stays. It is run-length coded as ``keep_flips``: the
rising line numbers at which the bit changes, starting from set. So [2, 5] drops the lines 2, 3 and 4.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    dense_rank,
    desc,
    equal_null,
    first,
    flatten,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    WHITESPACE,
    ascii_lower,
    digest,
    select_keyed_text,
    stored,
    update_from_report,
    clean_text,
)
from tallyhouse.llm.spans import let
from tallyhouse.operators.salting import SALT, find_hot_keys, with_salt


def _line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """The ``position`` and ``hash`` of every line that is long enough to be dropped."""
    stripped = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE)))
    lines = select_keyed_text(docs).select(
        *DOCUMENT_KEY, posexplode(stripped).alias("position", "line")
    )
    line_hash = digest(ascii_lower(col("line"))).alias("hash")
    return lines.filter(length("line") >= min_length).select(
        *DOCUMENT_KEY, "position", line_hash
    )


def _find_duplicate_occurrences(lines: DataFrame, min_documents: int) -> DataFrame:
    """The occurrences of widespread lines outside their first document, in the order of falling ids.

    The occurrences are shuffled once, into ranges of hashes, and read off in their sorted order. A hash that
    would fill a good part of a range is salted into pieces. There are only a few of those for each range,
    so their first document and their number of documents are summed up apart and broadcast.
    """
    frequent = find_hot_keys(lines, ["hash"])
    across_pieces = (
        lines.join(frequent, "hash", "left_semi")
        .select("hash", "doc_id")
        .distinct()
        .groupBy("hash")
        .agg(
            F.max("doc_id").alias("overall_first"),
            count("*").alias("overall_documents"),
        )
    )
    piece = ["hash", SALT]
    order = [desc("doc_id"), "position"]
    salted = with_salt(lines, frequent, spread_by=["doc_id", "position"])
    ranged = salted.repartitionByRange(*piece).sortWithinPartitions(*piece, *order)
    run = Window.partitionBy(*piece)
    return (
        ranged.withColumn("first", first("doc_id").over(run.orderBy(*order)))
        .withColumn("rank", dense_rank().over(run.orderBy(order[0])))
        .withColumn("documents", F.max("rank").over(run))
        .join(broadcast(across_pieces), "hash", "left")
        .filter(coalesce("overall_documents", "documents") >= min_documents)
        .filter(~equal_null("doc_id", coalesce("overall_first", "first")))
    )


def keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Report ``keep_flips`` for each document that loses lines; all others keep everything.

    Texts are split at line feeds. Lines are equal if they are so without outer ASCII white space and with A to Z
    lower-cased. A line of at least ``min_length`` code points that is in at least ``min_documents`` documents
    stays only in the one with the largest id, there as often as it occurs.

    Null or empty text is one empty line; a long one is read whole. Rows that share an id, repeated rows among
    them, count as one document, and so do all rows with a null id, which is the smallest. No rows give no
    rows; other columns are not read.
    """
    surplus = _find_duplicate_occurrences(
        stored(_line_hashes(docs, min_length), "line-hashes"), min_documents
    )
    dropped = col("dropped")
    following = transform("dropped", lambda position: position + 1)
    flips = sort_array(
        concat(array_except(dropped, following), array_except(following, dropped))
    )
    per_document = surplus.groupBy(*DOCUMENT_KEY).agg(
        collect_set("position").alias("dropped")
    )
    return stored(
        per_document.select(*DOCUMENT_KEY, flips.alias("keep_flips")), "keep-bitmaps"
    )


def _filter_lines(lines: Column, flips: Column) -> Column:
    def kept_runs(bounds: Column) -> Column:
        runs = sequence(lit(0), size(bounds) - 2, lit(2))
        return flatten(
            transform(
                runs, lambda i: F.slice(lines, bounds[i] + 1, bounds[i + 1] - bounds[i])
            )
        )

    return let(concat(array(lit(0)), flips, array(size(lines))), kept_runs)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop lines from ``text``, and add ``n_lines``, as they were before, and ``n_dropped``.

    Every row stays. One that loses all its lines has an empty text, and one that loses none keeps its text,
    null too. Other columns pass through, unless they have the name of an added one.
    """

    def changes(flips: Column) -> dict[str, Column]:
        lines = split(clean_text(), "\n")
        kept = array_join(let(lines, lambda found: _filter_lines(found, flips)), "\n")
        # Taking each flip less the result so far sums up end minus start over the dropped runs.
        n_dropped = aggregate(flips, lit(0), lambda so_far, flip: flip - so_far)
        return {
            "text": when(flips.isNotNull(), kept).otherwise(col("text")),
            "n_lines": size(lines).cast("bigint"),
            "n_dropped": zeroifnull(n_dropped).cast("bigint"),
        }

    return update_from_report(
        docs.drop("n_lines", "n_dropped"), bitmaps, "keep_flips", changes
    )
