"""Test that the CLI runs operators with the given options and never overwrites an output directory."""

import json

import pytest
from pyspark.errors import AnalysisException

from pennyproof.llm.__main__ import main
from pennyproof.operators.reshape import create_literal_df
from tests.llm.corpus import make_documents_df
from tests.llm.test_tool_calls import (
    LOG_SCHEMA,
    TOOLS,
    make_tool_turn,
    make_assistant_turn,
    make_tool_call,
)
from tests.support import collect_by_key


def test_token_counts_uses_given_vocabulary_and_does_not_overwrite_output(
    spark, tmp_path
):
    make_documents_df(spark, ["unable able", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (tmp_path / "pieces.txt").write_text("un\nable\n##able\n")
    command = [
        "token_counts",
        str(tmp_path),
        f"{tmp_path}/counts",
        "--vocabulary",
        f"{tmp_path}/pieces.txt",
    ]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/counts"), "doc_id", "n_tokens"
    ) == {0: 3, 1: 0}


def test_chat_transcripts_validates_tool_calls_against_given_schemas(spark, tmp_path):
    # The chat turns are synthetic test data.
    rows = [
        make_assistant_turn(
            conv_id, 0, make_tool_call("c", name="add", arguments={"n": n})
        )
        for conv_id, n in enumerate([1, "one"])
    ]
    conversations = create_literal_df(
        spark, LOG_SCHEMA, [*rows, make_tool_turn(0, 1, "c"), make_tool_turn(1, 1, "c")]
    )
    conversations.write.parquet(f"{tmp_path}/conversations.parquet")
    (tmp_path / "tools.json").write_text(json.dumps(TOOLS))
    main(
        [
            "chat_transcripts",
            str(tmp_path),
            f"{tmp_path}/chats",
            "--tools",
            f"{tmp_path}/tools.json",
        ]
    )
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/chats"), "conv_id", "problems"
    ) == {0: [], 1: ["invalid_arguments"]}
