"""Time-ordered validation folds over the trading calendar.

A fold is a set of day ranges (or row-position ranges) per role. The bounds
depend only on the number of trading days G (or rows N), a single number
counted by Spark, so the folds form a small table of at most a few dozen
ranges. Joined to the calendar (one row per day) it gives a day-to-(fold, role)
table, which grows with time only and is broadcast to the panel: assigning
folds never shuffles the panel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.calendar import global_positions, trading_calendar
from tickwise.operators.ranking import rank_within


@dataclass(frozen=True)
class Span:
    """Rows of ``role`` in fold ``fold`` have an index in ``[lo, hi)``."""

    fold: int
    role: str
    lo: int
    hi: int


def holdout_cut(days: int, train_pct: float = 80) -> int:
    """Last training day index of the holdout split: ``floor(G * pct / 100)``."""
    return (days * int(round(train_pct * 1000))) // 100_000


def walk_forward_spans(
    days: int, train: int = 300, test: int = 200, gap: int = 1, start: int | None = None,
    step: int | None = None, holdout_pct: float = 80, min_train: int = 99,
) -> list[Span]:
    """Walk-forward windows before the holdout cut, plus the holdout days as fold -1.

    For ``c = start, start + step, ...`` while ``c < E`` (E the holdout cut),
    fold f trains on ``[c - train, c)`` and tests on ``[c + gap, min(c + gap + test, G))``.
    """
    cut = holdout_cut(days, holdout_pct)
    c = train if start is None else start
    step = test if step is None else step
    spans, fold = [], 0
    while c < cut:
        lo = max(0, c - train)
        if c - lo >= min_train:
            spans.append(Span(fold, "train", lo, c))
            spans.append(Span(fold, "test", c + gap, min(c + gap + test, days)))
            fold += 1
        c += step
    spans.append(Span(-1, "holdout", cut + 1, days))
    return spans


def group_time_spans(days: int, k: int = 5) -> list[Span]:
    """Expanding folds: fold f trains on ``[0, t)`` and tests on ``[t, t + s)``, ``s = G // (k + 1)``."""
    if k + 1 > days:
        raise ValueError(f"{k} folds need at least {k + 1} trading days, found {days}")
    s = days // (k + 1)
    spans = []
    for f in range(k):
        t = days - (k - f) * s
        spans += [Span(f, "train", 0, t), Span(f, "test", t, t + s)]
    return spans


def purged_spans(days: int, k: int = 3, gap: int = 14, max_train: int = 485, max_test: int = 180) -> list[Span]:
    """Folds with ``gap`` days purged before each test block and capped train and test lengths."""
    s = min(days // (k + 1), max_test)
    spans = []
    for f in range(k):
        t = days - (k - f) * s
        lo, hi = max(0, t - gap - max_train), t - gap
        if hi <= lo:
            raise ValueError(f"fold {f} has an empty training range [{lo}, {hi})")
        spans += [Span(f, "train", lo, hi), Span(f, "test", t, t + s)]
    return spans


def tail_block_spans(rows: int, k: int = 4) -> list[Span]:
    """Blocks over the second half of the rows: train ``[p - b, p]``, test ``[p + 1, p + b)``."""
    h = rows // 2
    b = (rows - h) // (k + 1)
    spans = []
    for f in range(k):
        p = h + (rows - h) * f // k
        spans += [Span(f, "train", max(p - b, 0), p + 1), Span(f, "test", p + 1, min(p + b, rows))]
    return spans


def spans_frame(spark, spans: Sequence[Span]) -> DataFrame:
    return spark.createDataFrame(
        [(s.fold, s.role, s.lo, s.hi) for s in spans], "fold int, role string, lo long, hi long"
    )


def day_folds(calendar: DataFrame, spans: Sequence[Span]) -> DataFrame:
    """``(date, fold, role)`` for every calendar day inside a span: calendar-sized, broadcast later."""
    folds = spans_frame(calendar.sparkSession, spans)
    cond = (F.col("day_idx") >= F.col("lo")) & (F.col("day_idx") < F.col("hi"))
    return calendar.join(F.broadcast(folds), cond).select("date", "fold", "role", "day_idx", "lo")


def assign_day_folds(
    panel: DataFrame, calendar: DataFrame, spans: Sequence[Span]
) -> DataFrame:
    """Each panel row once per (fold, role) whose day range holds its date.

    The day-to-fold table has one row per day of each span.
    """
    folds = day_folds(calendar, spans).drop("day_idx", "lo")
    return panel.join(folds, "date")


def calendar_and_days(panel: DataFrame) -> tuple[DataFrame, int]:
    """The panel's calendar, kept for reuse, and its number of days."""
    cal = trading_calendar(panel).persist()
    return cal, cal.count()


def rows_in_spans(calendar: DataFrame, spans: Sequence[Span], role: str) -> dict[int, int]:
    """Panel rows of each fold's ``role`` block, summed over the calendar."""
    rows = {r["day_idx"]: r["rows"] for r in calendar.select("day_idx", "rows").collect()}
    return {s.fold: sum(rows.get(day, 0) for day in range(s.lo, s.hi)) for s in spans if s.role == role}


def keep_last_rows(assigned: DataFrame, calendar: DataFrame, spans: Sequence[Span], role: str, n: int) -> DataFrame:
    """Keep the last ``n`` rows in (date, code) order of every fold's ``role`` block, or all of a smaller one."""
    sizes = rows_in_spans(calendar, spans, role)
    return trim_leading_rows(assigned, calendar, spans, role, {fold: max(0, size - n) for fold, size in sizes.items()})


def trim_leading_rows(
    assigned: DataFrame, calendar: DataFrame, spans: Sequence[Span], role: str, n: int | Mapping[int, int]
) -> DataFrame:
    """Drop the first ``n`` rows (or ``n[fold]``) in (date, code) order of every fold's ``role`` block.

    A row's place in its block is the calendar's row offset of its day minus
    that of the block's first day, plus its rank by code inside the day. Only
    the day that holds a block's first kept row needs the in-day rank; it is
    computed for those rows alone by a distributed sort.
    """
    starts = [(s.fold, s.lo, n if isinstance(n, int) else n[s.fold]) for s in spans if s.role == role]
    first = calendar.sparkSession.createDataFrame(starts, "fold int, _lo int, _n long")
    base = calendar.select(F.col("day_idx").alias("_lo"), F.col("row_offset").alias("_base"))
    offsets = first.join(base, "_lo").select("fold", "_base", "_n")
    rows = calendar.select("date", "row_offset", F.col("rows").alias("_rows"))
    in_role = F.col("role") == role
    block = (
        assigned.join(F.broadcast(rows), "date")
        .join(F.broadcast(offsets), "fold", "left")
        .withColumn("_before", F.col("row_offset") - F.col("_base"))
    )
    cols = assigned.columns
    kept = block.where(~in_role | (F.col("_before") >= F.col("_n"))).select(*cols)
    partial = block.where(in_role & (F.col("_before") < F.col("_n")) & (F.col("_before") + F.col("_rows") > F.col("_n")))
    ranked = rank_within(
        partial.withColumn("_g", F.concat_ws("|", F.col("fold").cast("string"), F.col("date").cast("string"))),
        "_g", [F.col("code").asc()], out="_in_day",
    )
    kept_partial = ranked.where(F.col("_before") + F.col("_in_day") >= F.col("_n"))
    return kept.unionByName(kept_partial.select(*cols))


def assign_position_folds(panel: DataFrame, spans: Sequence[Span]) -> DataFrame:
    """Each positioned panel row once per (fold, role) whose position range holds it.

    The fold table is tiny, so the range condition runs as a broadcast
    nested-loop join that streams the panel once.
    """
    folds = spans_frame(panel.sparkSession, spans)
    cond = (F.col("position") >= F.col("lo")) & (F.col("position") < F.col("hi"))
    return panel.join(F.broadcast(folds), cond).drop("lo", "hi")


def positions(panel: DataFrame) -> DataFrame:
    """Zero-based position of each row in (date, code) order."""
    return global_positions(panel, ["date", "code"])
