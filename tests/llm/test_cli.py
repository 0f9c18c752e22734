"""End-to-end tests for every CLI subcommand."""

from footfall.llm.cli import build_parser, execute
from footfall.llm.tables import BENCHMARK, CONVERSATIONS, PAGES
from footfall.llm.token_files import read_token_files
from tests.llm.corpus import documents, generate_text, tokenizer_file
from tests.support import assert_rows, make_df


def _run_cli(spark, folder, source, command, *options):
    output_path = f"{folder}/{command}"
    execute(
        spark,
        build_parser().parse_args(
            [command, f"{folder}/{source}", output_path, *options]
        ),
    )
    return output_path


def test_document_pipeline_end_to_end(spark, tmp_path):
    # The email address is synthetic.
    texts = [
        generate_text(0, 60) + "jo@example.org",
        "short",
        generate_text(2, 60) + "All rights reserved.",
    ]
    texts += [generate_text(3, 60), texts[0]]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/raw")
    make_df(spark, BENCHMARK.schema, [(1, generate_text(3, 20))]).write.parquet(
        f"{tmp_path}/items"
    )
    steps = [
        ["filter-quality"],
        ["deduplicate", "--bits", "3"],
        ["decontaminate", "--benchmark", f"{tmp_path}/items"],
        ["licences", "--keep", "none", "permissive"],
        ["redact"],
        ["mix", "--weights", "web=1"],
        [
            "tokenize",
            "--tokenizer",
            tokenizer_file("byte_bpe_50k.json"),
            "--end-id",
            "50256",
        ],
    ]
    for (source, *_), step in zip([["raw"], *steps], steps):
        output_path = _run_cli(spark, tmp_path, source, *step)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/mix").select("text"),
        [[generate_text(0, 60) + "<EMAIL>"]],
    )
    assert_rows(
        read_token_files(spark, output_path).selectExpr("element_at(ids, -1)"),
        [[50256]],
    )
    counts_path = _run_cli(spark, tmp_path, "raw", "count-ngrams", "--order", "1")
    scores_path = _run_cli(
        spark, tmp_path, "mix", "score", "--order", "1", "--counts", counts_path
    )
    assert_rows(spark.read.parquet(scores_path).select("doc_id", "n_unseen"), [(0, 1)])


def test_warc_round_trip_and_chat_formatting(spark, tmp_path):
    make_df(spark, PAGES.schema, [(1, "http://example.org", "<p>")]).write.parquet(
        f"{tmp_path}/web"
    )
    _run_cli(spark, tmp_path, "web", "write-warc")
    records = spark.read.parquet(_run_cli(spark, tmp_path, "write-warc", "read-warc"))
    assert_rows(records.select("url", "payload"), [("http://example.org", b"<p>")])
    # The chat turn is synthetic.
    make_df(spark, CONVERSATIONS.schema, [(1, 0, "user", "Hi")]).write.parquet(
        f"{tmp_path}/turns"
    )
    chats = spark.read.parquet(_run_cli(spark, tmp_path, "turns", "format-chats"))
    assert_rows(chats.select("formatted"), [["[INST]Hi[/INST]"]])


def test_whole_flag_formats_long_chat_as_single_row(spark, tmp_path):
    # The chat turns are synthetic.
    turns = [(1, 0, "user", "Hi"), (1, 999, "assistant", "Bye")]
    make_df(spark, CONVERSATIONS.schema, turns).write.parquet(f"{tmp_path}/turns")
    chats = spark.read.parquet(
        _run_cli(spark, tmp_path, "turns", "format-chats", "--whole")
    )
    assert_rows(chats.select("formatted"), [["[INST]Hi[/INST][ASST]Bye</s>"]])
