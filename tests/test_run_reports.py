"""Per-run reports against plain counts."""

from collections import Counter, defaultdict

from shelfwatch.plans import pages


def _by_run(spark, tables_dir):
    """Pages, rejected pages and observations of every run, counted one by one."""
    stored = {r.page_id: r for r in spark.read.parquet(f"{tables_dir}/product_pages.parquet").select(
        "page_id", "run_id", "platform").collect()}
    rejected = {r.page_id: r.reason for r in pages.page_quarantine(spark, tables_dir).collect()}
    observed = pages.pages_to_observations(spark, tables_dir).collect()
    return stored, rejected, observed


def test_run_summary_counts(spark, sf001):
    stored, rejected, observed = _by_run(spark, sf001)
    expected = {run: [0, 0, 0, set()] for run in {r.run_id for r in stored.values()}}
    for page, row in stored.items():
        expected[row.run_id][0] += 1
        expected[row.run_id][1] += page in rejected
    for row in observed:
        counts = expected[stored[row.page_id].run_id]
        counts[2] += 1
        counts[3].add((row.platform, row.item_id, row.color, row.size))
    found = {r.run_id: [r.pages, r.rejected, r.observations, r.skus] for r in pages.run_summary(spark, sf001).collect()}
    assert found == {run: [a, b, c, len(d)] for run, (a, b, c, d) in expected.items()}
    assert any(r[1] for r in found.values())


def test_quarantine_report_counts(spark, sf001):
    stored, rejected, _ = _by_run(spark, sf001)
    fetched, counts = Counter((r.run_id, r.platform) for r in stored.values()), defaultdict(int)
    for page, reason in rejected.items():
        counts[stored[page].run_id, stored[page].platform, reason] += 1
    found = {(r.run_id, r.platform, r.reason): (r.rejected, r.pages) for r in pages.quarantine_report(spark, sf001).collect()}
    assert found == {key: (n, fetched[key[:2]]) for key, n in counts.items()}
