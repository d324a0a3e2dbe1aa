"""Test that each text job, run through the CLI, writes the expected rows and preserves unrelated columns."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from tallyhouse.llm.jobs import COMMANDS
from tallyhouse.llm.queries import VOCABULARY
from tests.helpers import write_file, write_table
from tests.llm.corpora import generate_prose

# The credential, email address and insult are synthetic test data.
SECRET = "token=q8Zr41LmXv07"
ADDRESS = "zq@mail.example"
INSULT = "grumblewort"
CONFLICTING_COLUMNS = dict.fromkeys(
    ["score", "n_lines", "n_words", "findings", "decoded"], "clash"
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command and returns its output rows, sorted by the first column.

    The output directory defaults to ``tmp_path / command``.
    """

    def run_command(command, *flags, **options):
        options = {"output": tmp_path / command} | options
        main(
            [
                command,
                *flags,
                *(f"--{name}={value}" for name, value in options.items()),
            ],
            spark,
            commands=COMMANDS,
        )
        table = pq.read_table(options["output"])
        return table.sort_by(table.column_names[0]).to_pylist()

    return run_command


def _rows(texts):
    common = {"lang": "en", "source": "source0", **CONFLICTING_COLUMNS}
    return [
        {"doc_id": i, "text": text, "n_chars": text and len(text), **common}
        for i, text in enumerate(texts)
    ]


def _write_corpus(directory, texts):
    schema = ", ".join(
        [DOCUMENTS.schema, *(f"{name} string" for name in CONFLICTING_COLUMNS)]
    )
    return write_file(directory / "corpus.parquet", schema, _rows(texts))


@pytest.mark.parametrize(
    "command, before, after",
    [
        (
            "sanitise-personal-data",
            [f"ask {ADDRESS}", "plain", None],
            ["ask [EMAIL]", "plain", None],
        ),
        (
            "remove-shared-lines",
            [f"{i}\n{'x' * 20}" for i in range(3)],
            ["0", "1", f"2\n{'x' * 20}"],
        ),
    ],
)
def test_rewrites_text_and_recomputes_n_chars(run, tmp_path, command, before, after):
    assert run(command, documents=_write_corpus(tmp_path, before)) == _rows(after)


def test_redacts_secrets_and_omits_them_from_report(run, tmp_path):
    actual = run(
        "redact-secrets",
        documents=_write_corpus(tmp_path, [f"use {SECRET}", None]),
        report=tmp_path / "report",
    )
    assert actual == _rows(["use [SECRET]", None])
    report = str(pq.read_table(tmp_path / "report").to_pylist())
    assert "live" in report and SECRET.removeprefix("token=") not in report


@pytest.mark.parametrize(
    "command, words", [("filter-by-quality", 5), ("remove-near-duplicates", 90)]
)
def test_retained_documents_match_written_report(run, tmp_path, command, words):
    texts = [generate_prose(0, 90), generate_prose(0, words)]
    assert run(
        command, documents=_write_corpus(tmp_path, texts), report=tmp_path / "report"
    ) == _rows(texts[:1])
    assert pq.read_table(tmp_path / "report").sort_by("doc_id")["kept"].to_pylist() == [
        True,
        False,
    ]


def test_drops_pages_from_hosts_above_max_bad_rate(run, tmp_path):
    pages = [
        {"url": f"http://{host}.example/", "verdict": "clash"}
        for host in ("fine", "spam")
    ]
    inputs = {
        "pages": pages,
        "outcomes": [page | {"bad": "spam" in page["url"]} for page in pages] * 30,
    }
    for name, rows in inputs.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / name)
    assert (
        run(
            "filter-pages",
            "--max-bad-rate=0.6",
            **{name: tmp_path / name for name in inputs},
        )
        == pages[:1]
    )


def test_decontaminate_drops_documents_or_removes_passages(run, tmp_path):
    inputs = {
        "documents": _write_corpus(tmp_path, ["clean", "so what is two and two?"]),
        "benchmark": write_table(
            BENCHMARK, tmp_path, [{"item_id": 1, "text": "What is two and two"}]
        ),
    }
    assert run("decontaminate", **inputs) == _rows(["clean"])
    assert run("decontaminate", "--cut", output=tmp_path / "cut", **inputs) == _rows(
        ["clean", "so ?"]
    )


def test_saved_model_removes_unseen_toxic_documents(run, tmp_path):
    texts = [f"{generate_prose(i, 20)} {INSULT * (i % 4 == 0)}" for i in range(200)]
    labels_path = write_table(
        LABELS, tmp_path, [{"doc_id": i, "toxic": int(i % 4 == 0)} for i in range(150)]
    )
    corpus_path = _write_corpus(tmp_path, texts)
    run(
        "train-toxicity-model",
        documents=corpus_path,
        labels=labels_path,
        output=tmp_path / "model",
    )
    clean_rows = [row for row in _rows(texts) if INSULT not in row["text"]]
    assert (
        run("remove-toxic", documents=corpus_path, model=tmp_path / "model")
        == clean_rows
    )


def test_manifest_records_shard_bounds(run, tmp_path):
    corpus_path = _write_corpus(tmp_path, ["x" * length for length in range(1, 7)])
    actual = run(
        "shard-documents",
        documents=corpus_path,
        manifest=tmp_path / "manifest",
        shards=2,
        by="n_chars",
    )
    assert [row["shard"] for row in actual] == [0, 0, 0, 1, 1, 1]
    manifest = pq.read_table(tmp_path / "manifest").sort_by("shard").to_pylist()
    assert [tuple(row.values()) for row in manifest] == [(0, 3, 1, 3), (1, 3, 4, 6)]


def test_tokenise_detokenise_round_trip(run, tmp_path):
    texts = [generate_prose(0, 50), "\U0001f600 中文"]
    vocabulary_path = f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}"
    assert (
        "text"
        not in run(
            "tokenise",
            documents=_write_corpus(tmp_path, texts),
            vocabulary=vocabulary_path,
        )[0]
    )
    assert run(
        "detokenise", tokens=tmp_path / "tokenise", vocabulary=vocabulary_path
    ) == _rows(texts)


def test_does_not_overwrite_input_or_existing_output(run, tmp_path):
    corpus_path = _write_corpus(tmp_path, ["text"])
    existing_path = _write_corpus(tmp_path / "other", ["other"])
    with pytest.raises(ValueError, match="overlaps"):
        run("remove-shared-lines", documents=corpus_path, output=corpus_path)
    with pytest.raises(FileExistsError):
        run("remove-shared-lines", documents=corpus_path, output=existing_path)
    assert pq.read_table(existing_path).to_pylist() == _rows(["other"])
