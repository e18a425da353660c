"""Change detection between two full ledger snapshots, for sources without a change feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.functions.money import total
from cashtide.operators.changes import apply_changes, get_latest_changes, without_nan
from cashtide.operators.joins import lookup, split_join_candidates
from cashtide.schemas import LEDGER
from cashtide.session import materialize
from cashtide.sources.books import read_table

_COMPARED_COLUMNS = [column for column in LEDGER.columns if column != "ref_nbr"]


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the documents that were 'added', 'removed' or 'changed' between two raw ledger snapshots.

    A document is all rows sharing a ``ref_nbr``, including null, and it differs if any row occurs a
    different number of times. Values are compared exactly, treating NaN as null. ``changed_columns`` lists
    the columns whose sets of values differ. Every step aggregates on whole rows or single values, so a
    very large document is never collected in a single task. Each snapshot is scanned twice: row digests
    identify the documents to compare, and only those are shuffled with all their columns.
    """
    snapshots = old_df.selectExpr(*LEDGER.columns, "false AS is_new").union(
        new_df.selectExpr(*LEDGER.columns, "true")
    )
    count_exprs = aliased_columns(
        old_rows="count_if(NOT is_new)", new_rows="count_if(is_new)"
    )
    mismatched_keys = materialize(_find_digest_mismatches(without_nan(snapshots)))
    row_counts = materialize(
        without_nan(_get_document_rows(mismatched_keys, snapshots))
        .groupBy(*LEDGER.columns)
        .agg(*count_exprs)
    )
    diffs = materialize(_diff_documents(row_counts))
    multi_row_docs = diffs.where("is_mixed").drop("changed_columns")
    multi_row_diffs = lookup(
        multi_row_docs,
        _find_changed_columns(_get_document_rows(multi_row_docs, row_counts)),
        ["ref_nbr"],
    ).fillna({"changed_columns": ""})
    return diffs.where("NOT is_mixed").unionByName(multi_row_diffs).drop("is_mixed")


def _find_digest_mismatches(snapshots: DataFrame) -> DataFrame:
    """Return the keys of documents where the count of a row digest (two 64-bit hashes) differs between snapshots."""
    # xxhash64 skips nulls, so without null flags a value moving to an adjacent null column would go undetected.
    hash_inputs = [f"isnull({column}), {column}" for column in _COMPARED_COLUMNS]
    digest = aliased_columns(
        forwards=f"xxhash64({', '.join(hash_inputs)})",
        backwards=f"xxhash64({', '.join(hash_inputs[::-1])})",
    )
    return (
        snapshots.groupBy("ref_nbr", *digest)
        .agg(*aliased_columns(surplus="sum(IF(is_new, 1, -1))"))
        .where("surplus != 0")
        .select("ref_nbr")
        .distinct()
    )


def _get_document_rows(documents: DataFrame, df: DataFrame) -> DataFrame:
    candidate_rows, _ = split_join_candidates(df, documents, ["ref_nbr"])
    return lookup(candidate_rows, documents.select("ref_nbr"), ["ref_nbr"], "semi")


def _diff_documents(row_counts: DataFrame) -> DataFrame:
    """Return one row per document that differs between the snapshots.

    ``changed_columns`` is unreliable where ``is_mixed`` is set, which marks changed documents with
    multiple distinct rows in either snapshot.
    """
    sides = ("old", "new")
    row_struct = f"struct({', '.join(_COMPARED_COLUMNS)})"
    comparison = row_counts.groupBy("ref_nbr").agg(
        *aliased_columns(
            change="CASE 0 WHEN sum(old_rows) THEN 'added' WHEN sum(new_rows) THEN 'removed' ELSE 'changed' END",
            **{f"{side}_rows": f"sum({side}_rows)" for side in sides},
            **{
                f"{side}_amount": total(f"CAST({side}_rows AS decimal(19,0)) * amount")
                for side in sides
            },
            **{
                f"{side}_row": f"any_value(IF({side}_rows > 0, {row_struct}, NULL), true)"
                for side in sides
            },
            differs="bool_or(old_rows != new_rows)",
            is_mixed="greatest(count_if(old_rows > 0), count_if(new_rows > 0)) > 1",
        )
    )
    changed_columns_expr = _concat_matching_names(
        f"NOT (old_row.{column} <=> new_row.{column})" for column in _COMPARED_COLUMNS
    )
    return derive(
        comparison.where("differs"),
        is_mixed="is_mixed AND change = 'changed'",
        changed_columns=f"IF(change = 'changed', {changed_columns_expr}, NULL)",
    ).drop("old_row", "new_row", "differs")


def _find_changed_columns(row_counts: DataFrame) -> DataFrame:
    string_casts = ", ".join(f"string({column})" for column in _COMPARED_COLUMNS)
    return (
        row_counts.selectExpr(
            "ref_nbr",
            "old_rows",
            "new_rows",
            f"posexplode(array({string_casts})) AS (place, value)",
        )
        .groupBy("ref_nbr", "place", "value")
        .agg(*aliased_columns(on_one_side="sum(old_rows) = 0 OR sum(new_rows) = 0"))
        .where("on_one_side")
        .groupBy("ref_nbr")
        .agg(
            *aliased_columns(
                changed_columns=_concat_matching_names(
                    f"bool_or(place = {index})"
                    for index in range(len(_COMPARED_COLUMNS))
                )
            )
        )
    )


def _concat_matching_names(predicates: Iterable[str]) -> str:
    name_exprs = (
        f"IF({predicate}, {literal(column)}, NULL)"
        for predicate, column in zip(predicates, _COMPARED_COLUMNS, strict=True)
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def ledger_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that differ between the exported ledger and the ledger with all changes applied."""
    raw_ledger = read_table(spark, data_dir, "invoice_ledger")
    changes = materialize(
        get_latest_changes(read_table(spark, data_dir, "ledger_updates"))
    )
    return diff_snapshots(raw_ledger, apply_changes(raw_ledger, changes))
