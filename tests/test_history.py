"""The history of the reports against reports computed again at every load time."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.operators import prepare, reconcile
from ledgerspark.plans import reports

from .golden import LOADED, PATH_A, staged_rows

KEYS = ["company", "interval_label", "account_key", "document"]
SHOWN = [*KEYS, "supplier", "date_raw", "balance"]


def report_at(staged, names, moment):
    rows = reconcile.supplier_composition(prepare.prepare(staged.where(F.col("loaded_at") <= moment), names=names))
    return sorted(tuple(r) for r in rows.select(SHOWN).collect())


def held_at(spans, moment):
    return sorted(tuple(r[c] for c in SHOWN) for r in spans
                  if r.valid_from <= moment and (r.valid_to is None or r.valid_to > moment))


def check_spans(spans):
    """Spans of a row are in order, not empty, and touch only where what they show differs."""
    spans = sorted(spans, key=lambda r: (*[r[k] for k in KEYS], r.valid_from))
    assert all(r.valid_to is None or r.valid_from < r.valid_to for r in spans)
    for one, following in zip(spans, spans[1:]):
        if all(one[k] == following[k] for k in KEYS):
            assert one.valid_to is not None and one.valid_to <= following.valid_from
            assert one.valid_to < following.valid_from or any(one[c] != following[c] for c in SHOWN)


def day(n):
    return LOADED + dt.timedelta(days=n)


def invented_loads():
    """The small ledger loaded over some days, its older year last, with entries made up for the test:
    an invoice that is paid and booked again, and one hidden while its account is even."""
    rows = [(r[0], r[1], day(4 + r[1] % 2 if r[0] == PATH_A else r[1] % 3), *r[3:]) for r in staged_rows()]
    extra = [(0, "104", "9", "C", "10,00"), (1, "104", "9", "D", "10,00"), (3, "104", "9", "C", "10,00"),
             (0, "105", "7", "C", "5,00"), (2, "105", "8", "D", "5,00"), (3, "105", "6", "C", "1,00"),
             (3, "105", "5", "C", "abc"), (5, "105", None, "C", "2,00")]
    rows += [("/exports/Alfa - extra.csv", n + 2, day(when), "02/02/2023", "2.1.2.01.009", account, None, document,
              "1 - Normal", side, amount, None) for n, (when, account, document, side, amount) in enumerate(extra)]
    return rows + [(*rows[0][:2], day(9), *rows[0][3:])]  # one line staged again later


def test_stored_history_ends_at_the_current_report(spark, small_tables):
    staged = reports.staged_ledger(spark, small_tables)
    spans = reports.report_history_job(spark, small_tables).collect()
    check_spans(spans)
    times = sorted(r.loaded_at for r in staged.select("loaded_at").distinct().collect())
    names = prepare.company_names(staged)
    for moment in (times[len(times) // 3], times[2 * len(times) // 3], times[-1]):
        assert held_at(spans, moment) == report_at(staged, names, moment)
    assert sum(r.valid_to is None for r in spans) == len(held_at(spans, times[-1]))
