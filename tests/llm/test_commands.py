"""The insult in this file is synthetic test data."""

import shlex

import pytest

from tests.llm.corpus import collect_ordered_by_id, make_documents_df, generate_prose
from tripline.cli import build_parser, main
from tripline.llm.commands import COMMANDS
from tripline.llm.toxicity import ToxicityModel


def test_every_command_has_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            build_parser(COMMANDS).parse_args(
                [command.__name__.replace("_", "-"), "--help"]
            )
        assert exc_info.value.code == 0 and capsys.readouterr().out


def test_filters_documents_then_scores_with_saved_model(spark, tmp_path):
    make_documents_df(
        spark, [generate_prose(1), "short", f"you dimwit {generate_prose(2)}"]
    ).write.parquet(f"{tmp_path}/raw")
    (tmp_path / "model.json").write_text(ToxicityModel({"dimwit": 5.0}).to_json())
    for command in (
        f"drop-low-quality --docs {tmp_path}/raw --save {tmp_path}/good",
        f"apply-toxicity --docs {tmp_path}/good --model {tmp_path}/model.json --save {tmp_path}/s",
    ):
        assert main(shlex.split(command), COMMANDS) == 0
    assert list(
        map(round, collect_ordered_by_id(spark.read.parquet(f"{tmp_path}/s"), "score"))
    ) == [0, 1]
