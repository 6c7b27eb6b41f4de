"""Test that documents in the library's canonical format skip the expensive per-field validation."""

import math

from pyspark.sql import functions as F

from runshift.functions.documents import is_well_formed, parse_document
from runshift.operators import documents
from tests.support import assert_rows_equal, make_df, make_tables


def render_document(spark):
    tables = make_tables(
        spark,
        runs=[("r", "1", "FINISHED", 5)],
        tags=[("r", "a", None), ("r", "b", '図 "x"\n')],
        params=[("r", "seed", "7")],
        metrics=[("r", "loss", math.nan, 1, 1), ("r", "rate", 1e-7, 1, 1)],
    )
    return documents.run_documents(tables).first().document


def test_canonical_document_skips_field_validation(spark, monkeypatch):
    bodies = make_df(spark, "body string", [(render_document(spark),)])
    monkeypatch.setattr(
        documents, "is_well_formed", lambda body: F.raise_error(body).cast("boolean")
    )
    assert_rows_equal(
        documents.with_parsed_document(bodies, F.col("body")),
        bodies.select("body", parse_document(F.col("body"))),
    )


def test_non_canonical_documents_fall_back_to_full_validation(spark):
    # Synthetic edits that either keep the document valid or deliberately corrupt it.
    valid_edits = [('"seed":', '"seed" : '), ('{"info"', '{"more":1,"info"')]
    invalid_edits = [
        ('"7"', "7"),
        ('"seed":"7"', '"seed":"7","seed":"8"'),
        (":5", ':"5"'),
        ("}}}", "}}}x"),
        ("}}}", "}}"),
    ]
    text, body = render_document(spark), F.col("body")
    bodies = make_df(
        spark,
        "body string",
        zip(
            [
                *(text.replace(*edit) for edit in valid_edits + invalid_edits),
                None,
                "",
                "null",
            ]
        ),
    )
    parsed = documents.with_parsed_document(bodies, body)
    assert_rows_equal(
        parsed,
        bodies.select("body", F.when(is_well_formed(body), parse_document(body))),
    )
    assert parsed.where("document IS NOT NULL").count() == len(valid_edits)
