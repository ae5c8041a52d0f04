"""Tests for the corpus CLI commands, run in sequence on a synthetic corpus."""

import pytest

from moodwire.llm.__main__ import COMMANDS, main
from tests.llm.corpus import generate_text
from tests.support import column, create_df, rows


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_chained_commands_run_end_to_end(spark, tmp_path, library_ids):
    texts = [
        f"{generate_text(1, 60)} MIT License",
        "too short",
        generate_text(2, 60),
        generate_text(2, 60),
        generate_text(3, 60),
    ]
    tables = {
        "0": create_df(enumerate(texts), "doc_id INT, text STRING").selectExpr(
            "*", "'web' AS source"
        ),
        "labels": create_df([(0, True)], "doc_id INT, trusted BOOLEAN"),
        "items": create_df([(1, texts[4])], "item_id INT, text STRING"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))
    steps = [
        f"quality --labels {tmp_path}/labels",
        "dedup-lines",
        f"decontaminate --benchmark {tmp_path}/items",
        "dedup-substrings",
        "licenses",
        "tokens",
        "shard --max-bytes 500",
        "pack --window 64 --weight web=1",
    ]
    for n, step in enumerate(steps):
        main(
            [
                *step.split(),
                "--input",
                f"{tmp_path}/{n}",
                "--output",
                f"{tmp_path}/{n + 1}",
            ]
        )

    token_counts = [len(library_ids(texts[n])) for n in (0, 2)]
    shards_df, windows_df = (spark.read.parquet(f"{tmp_path}/{n}") for n in (7, 8))
    expected = [(0, ["mit"], token_counts[0]), (2, [], token_counts[1])]
    assert rows(shards_df, "doc_id", "licenses", "n_tokens") == expected
    assert sum(column(windows_df, "n_tokens")) == sum(token_counts) + 2
