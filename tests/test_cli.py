"""End-to-end tests for the command-line interface."""

import re
import shlex
from pathlib import Path

import pytest

from moodwire import schemas
from moodwire.cli import COMMANDS, build_parser, main
from moodwire.operators.binary_messages import encode_binary
from moodwire.plans.catalog import QUERIES
from moodwire.sources.tables import read_table
from tests import awkward
from tests.support import column, messages, post, posts, rows


@pytest.fixture
def run(tmp_path, dataset, capsys):
    """Run a command and return stdout; ``@`` expands to the temp dir, ``%`` to the dataset dir."""

    def run_command(line: str) -> str:
        main(
            shlex.split(
                line.replace("@", f"{tmp_path}/").replace("%", f"{dataset('awkward')}/")
            )
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stream(run):
    """Run a streaming command from the earliest offset until drained, with its own checkpoint."""
    return lambda line: run(
        f"{line} --start earliest --drain --checkpoint @{abs(hash(line))}"
    )


@pytest.fixture
def count(spark, tmp_path):
    return lambda name: read_table(spark, str(tmp_path / name), "id STRING").count()


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_every_command_and_query_is_documented():
    repo_root = Path(__file__).parents[1]
    assert set(COMMANDS) <= set(
        re.findall(r"`([\w-]+)`", (repo_root / "README.md").read_text("utf-8"))
    )
    assert set(QUERIES) <= set(
        re.findall(r"`(\w+)`", (repo_root / "docs/queries.md").read_text("utf-8"))
    )


def test_streaming_pipeline_processes_generated_posts_end_to_end(
    spark, run, stream, count, tmp_path
):
    run("generate --count 30 --output @input")
    stream("score-to-topic --input @input --output @scored")
    stream("dashboard --input @scored --table @dashboard")
    stream("feed --input @scored --table @feed")
    stream("watch rollup --input @scored --table @rollup")
    stream("deduplicate --input @input --table @unique")
    stream("end-to-end-latency --input @input --scored @scored --table @pairs")
    assert count("feed") == count("unique") == count("pairs") == 30
    assert rows(read_table(spark, f"{tmp_path}/dashboard", "total_posts BIGINT")) == [
        (30,)
    ]
    rollup_df = read_table(spark, f"{tmp_path}/rollup", "total_records BIGINT")
    assert sum(column(rollup_df, "total_records")) == 30


def test_warehouse_table_lifecycle(spark, run, stream, count, dataset, tmp_path):
    source_count = spark.read.parquet(
        f"{dataset('awkward')}/stored_posts.parquet"
    ).count()
    run("load --posts %stored_posts.parquet --table @posts")
    run("publish --posts @posts --output @input")
    stream("ingest --input @input --table @posts --quarantine @rejects")
    stream("replay-missing --input @input --table @posts --quarantine @rejects")
    assert (count("posts"), count("rejects")) == (2 * source_count, 0)

    assert (
        run("consolidate --table @posts --first 2025-06-10 --last 2025-06-10")
        == "2025-06-10\n"
    )
    run("report summary --posts @posts --day 2025-06-10 --save @doubled")
    run("backfill --input @input --table @posts --first 2025-06-10 --last 2025-06-10")
    doubled_count = spark.read.parquet(f"{tmp_path}/doubled").head().total_records
    assert f"|{doubled_count // 2} " in run(
        "report summary --posts @posts --day 2025-06-10"
    )

    expired_dates = run("expire --table @posts --as-of 2025-06-11").split()
    assert expired_dates and f"event_date={expired_dates[0]}/version=0" in run(
        "superseded --table @posts"
    )
    run("compact --posts @posts --table @latest")
    assert 0 < count("latest") < source_count


def test_topic_and_queue_ingestion_with_consumer_takeover(run, stream, count):
    topic_args = "--input %raw_messages.parquet"
    queue_args = "--input queue:%queue_deliveries.parquet"
    stream(f"ingest {queue_args} --table @posts --quarantine @rejects")
    assert count("posts") + count("rejects") == 80
    run("recover --quarantine @rejects --table @recovered")
    assert 0 < count("recovered") < count("rejects")
    stream(f"upsert {topic_args} {queue_args} --table @current --quarantine @rejects")
    takeover_args = "--commits %offset_commits.parquet --group nobody --at 2020-01-01"
    stream(f"take-over {topic_args} {takeover_args} --table @taken")
    assert count("current") > 0 and count("taken") == 240


@pytest.mark.parametrize(
    ("prepare", "choice"),
    [
        (
            "merge-lexicon --file @edits.tsv --into @merged",
            "--lexicon @merged/terms --full-rules",
        ),
        ("train --labels %labeled_posts.parquet --model @model", "--model @model"),
        (
            "retrain --labels %labeled_posts.parquet --registry @models",
            "--registry @models",
        ),
    ],
)
def test_rescore_supports_each_scorer_type(spark, run, tmp_path, prepare, choice):
    (tmp_path / "edits.tsv").write_text("zork\t2.5\n")
    run(prepare)
    run(f"rescore --posts %stored_posts.parquet --table @rescored {choice}")
    rescored_df = read_table(spark, f"{tmp_path}/rescored", schemas.STORED_POST_SCHEMA)
    assert len(set(column(rescored_df, "sentiment_score"))) > 20


def test_merges_learned_lexicon(run, count):
    run("learn-lexicon --labels %labeled_posts.parquet --file @learnt")
    run(
        "merge-lexicon --lexicon %sentiment_lexicon.parquet --file @learnt --into @merged"
    )
    assert (
        count("merged/terms") > len(awkward.LEXICON)
        and count("merged/rejected_lines") == 0
    )


def test_ingests_protobuf_messages_with_custom_scorer(spark, stream, count, tmp_path):
    pytest.importorskip("google.protobuf")
    encoded = column(posts(post()).select(encode_binary().alias("value")), "value")
    messages(*encoded, None).write.parquet(f"{tmp_path}/input")
    # MagicMock works as a scorer factory: every task can import it, and its results convert to 1.
    scorer_args = "--scorer unittest.mock:MagicMock"
    stream(
        f"ingest --protobuf --input @input --table @posts --quarantine @rejects {scorer_args}"
    )
    stored_df = read_table(spark, f"{tmp_path}/posts", schemas.STORED_POST_SCHEMA)
    assert column(stored_df, "sentiment_score") == [1.0] and count("rejects") == 1


def test_score_command_requires_one_sink(spark, stream, tmp_path):
    with pytest.raises(SystemExit, match="either --table or --connector"):
        stream("score --input generated:5")
    stream(
        "score --input generated:5 --connector json --connector-option path=@results"
    )
    assert spark.read.json(f"{tmp_path}/results").count() == 5


@pytest.mark.parametrize(
    ("line", "heading"),
    [
        ("query latest_lag --data %", "lag_seconds"),
        (
            "reconcile --input %raw_messages.parquet --posts %stored_posts.parquet",
            "status",
        ),
        (
            "consumer-lag --input %raw_messages.parquet --commits %offset_commits.parquet",
            "oldest",
        ),
        ("offset-gaps --input %raw_messages.parquet", "first_missing"),
        ("schema-drift --input %raw_messages.parquet", "json_type"),
        ("suggest-terms --posts %stored_posts.parquet", "polarity"),
        ("explain-scores --posts %stored_posts.parquet", "reversed"),
        ("compare-scorer --posts %stored_posts.parquet", "new_label"),
        ("tune-threshold --labels %labeled_posts.parquet", "macro_f1"),
    ],
)
def test_prints_results_up_to_row_limit(run, line, heading):
    output = run(f"{line} --rows 1")
    assert heading in output and "only showing top 1 row" in output


def test_reports_match_across_path_catalog_and_connector_sources(run, stream):
    ingest_command = "ingest --input %raw_messages.parquet"
    stream(
        f"{ingest_command} --connector orc --connector-option path=@external --quarantine @set_aside"
    )
    stream(f"{ingest_command} --table @posts --name ingested --quarantine @rejects")
    sources = [
        "@posts",
        "table:ingested",
        "connector:orc --posts-option path=@external",
    ]
    reports = [run(f"report distribution --posts {source}") for source in sources]
    assert len({frozenset(report.splitlines()) for report in reports}) == 1
    assert "total_records" in run(f"monitor --posts {sources[-1]} --day 2025-06-10")


def test_load_test_reports_stored_record_counts(run):
    assert re.search(r"\|50 +\|50 +\|0 +\|0 +\|0 ", run("load-test --count 50"))
