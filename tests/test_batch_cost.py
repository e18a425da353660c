"""Test that a single-document batch reads and writes only a small fraction of a large store."""

import pytest

from cashtide.operators.cleaning import clean_ledger
from cashtide.plans.maintenance.ledger_store import StoredProfiles
from cashtide.plans.maintenance.versions import VersionHistory
from cashtide.schemas import LEDGER
from cashtide.session import materialize
from cashtide.streaming.exports import ExportLoader
from cashtide.streaming.predictions import MissedPayments
from cashtide.streaming.totals import OpenBalances, WeeklyCollections

NUM_DOCUMENTS = 20_000


def postings(spark, first_update_id, count=NUM_DOCUMENTS):
    """Generate one upsert per document, with every second one paid. Long synthetic keys inflate the store size."""

    def long_key_expr(seed):
        return f"array_join(transform(sequence(1, 8), part -> sha2(concat({seed}, '/', part), 512)), '')"

    return spark.range(count).selectExpr(
        f"id + {first_update_id} AS update_id",
        *(
            f"TIMESTAMP_NTZ'2024-08-01 00:00:00' AS {column}"
            for column in ("posted_at", "received_at")
        ),
        "'upsert' AS change_type",
        f"{long_key_expr('id')} AS ref_nbr",
        *(
            "'north' AS company",
            "'n1' AS company_id",
            "string(id DIV 4) AS cust_id",
            "'acme' AS customer_name",
        ),
        *(
            "'kim' AS bu_leader",
            "'ash' AS collection_agent",
            "45500D AS doc_serial",
            "45530D AS due_serial",
        ),
        *("45510D AS collection_serial", "CAST(10 AS decimal(18,2)) AS amount"),
        *("IF(id % 2 = 0, 'past', 'present') AS status", "10D AS dso_days"),
    )


def ledger_and_profiles(spark, folder):
    store = StoredProfiles(spark, folder)
    store.seed(postings(spark, 0).select(*LEDGER.columns))
    return store.refresh


def version_history(spark, folder):
    history = VersionHistory(spark, folder)
    history.load(postings(spark, 0))
    return history.load


def open_balances(spark, folder):
    job = OpenBalances(spark, folder).seed(clean_ledger(postings(spark, 0)))
    return lambda batch: job.apply(batch, "next")


def weekly_collections(spark, folder):
    job = WeeklyCollections(spark, folder)
    job.apply(postings(spark, 0), "first")
    return lambda batch: job.apply(batch, "next")


def missed_payments(spark, folder):
    job = MissedPayments(spark, folder).seed(clean_ledger(postings(spark, 0)))
    job.apply(postings(spark, 0), "first")
    return lambda batch: job.apply(batch, "next")


def export_lines(spark, folder):
    def to_export_lines(df):
        file_name = "concat('ledger/', cust_id) AS file_name"
        return df.selectExpr(
            file_name, "update_id AS line_no", "binary(ref_nbr) AS raw_bytes"
        )

    job = ExportLoader(spark, folder)
    job.apply(to_export_lines(postings(spark, 0)), "first")
    return lambda batch: job.apply(to_export_lines(batch), "next")


@pytest.mark.parametrize(
    "fill",
    [
        ledger_and_profiles,
        version_history,
        open_balances,
        weekly_collections,
        missed_payments,
        export_lines,
    ],
)
def test_batch_io_is_small_fraction_of_store_size(
    spark, tmp_path, configure, bytes_moved, fill
):
    # Use small Parquet pages to match the page count of a much larger store at the default page size.
    configure({"parquet.page.row.count.limit": "100"})
    apply_batch = fill(spark, str(tmp_path))
    store_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    batch = materialize(postings(spark, NUM_DOCUMENTS, count=1))
    assert bytes_moved(lambda: apply_batch(batch)) < store_bytes / 8
