"""Test that columns added by an operator replace input columns with the same name."""

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, table
from wearline.llm.line_dedup import dedup_lines
from wearline.llm.mixing import mix_sources, temperature_weights
from wearline.llm.secret_scan import find_secrets
from wearline.llm.toxicity import score_toxicity, train_toxicity_model


def scored(docs):
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    return score_toxicity(docs, train_toxicity_model(docs, labels))


@pytest.mark.parametrize(
    "operator, added",
    [
        (
            lambda docs: mix_sources(docs, temperature_weights(1), epochs=3),
            ["copy", "shuffle_key"],
        ),
        (scored, ["score"]),
        (find_secrets, ["secrets"]),
        (lambda docs: dedup_lines(docs, 0), ["n_lines_removed"]),
    ],
)
def test_added_column_replaces_input_column_with_same_name(spark, operator, added):
    # The token is a dummy value, not a real secret.
    rows = [(1, "one line\ntoken=abcdefgh", "s"), (2, "one line", "s")]
    docs = table(spark, "doc_id long, text string, source string", rows)
    actual = operator(docs.withColumns({name: lit("own") for name in added}))
    assert actual.columns == [*docs.columns, *added]
    assert_same_rows(actual, operator(docs))
