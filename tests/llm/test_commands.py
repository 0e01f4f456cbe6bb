import pytest

from tests.support import collect_tuples, write_parquet
from threadmill.cli import build_parser, main
from threadmill.llm.jobs import COMMANDS
from threadmill.llm.queries import COUNTING_VOCABULARY, PACKING_VOCABULARY
from threadmill.llm.tokenizing import vocabulary_path


def test_every_operator_has_a_cli_command():
    help_text = build_parser(COMMANDS).format_help()
    assert len(COMMANDS) == 13 and all(
        name.replace("_", "-") in help_text for name in COMMANDS
    )


@pytest.mark.parametrize(
    "command, vocabulary, column, expected",
    [
        ("redact", [], "text", "a [REDACTED]"),
        ("depersonalize", [], "text", "a password=example"),
        ("tokens", [COUNTING_VOCABULARY], "n_tokens", 4),
        ("pack", [PACKING_VOCABULARY], "lengths", [5]),
    ],
)
def test_command_writes_output_and_refuses_to_overwrite(
    spark, tmp_path, out, command, vocabulary, column, expected
):
    # This is a dummy password.
    rows = [dict(doc_id=1, text="a password=example")]
    documents_path = write_parquet(
        tmp_path / "documents.parquet", "doc_id bigint, text string", rows
    )
    arguments = [command, documents_path, *map(vocabulary_path, vocabulary), out]
    assert [main(arguments, COMMANDS), main(arguments, COMMANDS)] == [0, 2]
    assert collect_tuples(spark.read.parquet(out).select(column)) == [(expected,)]
