"""Shared preparation of both reports.

Staged export lines become typed ledger entries (``clean_ledger``); supplier
liability lines are then cut to each company's year interval, opening
balances are counted once, and every entry gets its signed amount.

Scale notes.  The staged table may hold a line several times (loader
retries), so lines are de-duplicated on ``(source_file, line_no)``.  Where
only sums per document are wanted, this happens where the lines of a document
meet, in the shuffle that the sums need anyway.  The
account-prefix filter runs first and reaches the Parquet scan.  Year bounds
are computed from a compact per-document-and-year aggregate rather than with
a window over raw lines, so a company or a hot account never lands on a
single task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    AMOUNT_TYPE,
    amount_readable,
    base_name,
    canonical_key,
    company_label,
    company_raw,
    fill_placeholder,
    fold_accents,
    is_credit,
    is_movement,
    parse_amount,
    parse_entry_date,
    signed,
)
from ..tables import ROW_COUNT, join_small, materialize, spread, write_table

# Chart-of-accounts prefix of the supplier liability accounts.
SUPPLIER_PREFIX = "2.1.2.01"

# Balances whose absolute value is at most this are settled.
TOLERANCE = Decimal("0.009")

# The report intervals: label and number of latest years (None = all years).
INTERVALS = (
    ("Todos os anos", None),
    ("Ano atual", 1),
    ("2 últimos anos", 2),
    ("3 últimos anos", 3),
)
ALL_YEARS = INTERVALS[0][0]

# Text columns of a staged export line, in the staged table's order.
TEXT_COLUMNS = (
    "date_raw", "account", "account_key", "description", "document",
    "entry_type", "side", "amount", "supplier",
)
STAGED_COLUMNS = ("source_file", "line_no", "loaded_at") + TEXT_COLUMNS
KEY_COLUMNS = ("document", "account_key", "entry_type")


def label_of_path(path: Column) -> Column:
    """Company label read from a file path (null when the name has none)."""
    return company_label(company_raw(base_name(path)))


# Attribute holding the files of a staged ledger, listed once.
STAGED_FILES = "_ledgerspark_files"


def staged_files(staged: DataFrame) -> DataFrame:
    """The distinct files of a staged ledger with their numbers of ``lines``, stored on first use."""
    files = getattr(staged, STAGED_FILES, None)
    if files is None:
        files = materialize(staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines")))
        setattr(staged, STAGED_FILES, files)
    return files


def count_lines(staged: DataFrame) -> int:
    """Number of staged lines, copies included."""
    return staged_files(staged).agg(F.sum("lines")).first()[0] or 0


def company_names(staged: DataFrame) -> DataFrame:
    """Map each company label found in file names to its company.

    Labels equal after accent folding name one company, called by the
    smallest such label in code-point order.  Works on distinct file names,
    so its size follows the number of files, not of lines.  The names are stored
    first: the optimizer would else merge the steps and read a label from every line.
    """
    labels = staged_files(staged).select(label_of_path(F.col("source_file")).alias("label"))
    return names_from_labels(labels)


def names_from_labels(labels: DataFrame) -> DataFrame:
    """Company of each distinct non-null ``label``: the smallest label among
    those equal after accent folding."""
    labels = labels.where(F.col("label").isNotNull()).distinct()
    folded = labels.withColumn("folded", fold_accents(F.col("label")))
    canon = folded.groupBy("folded").agg(F.min("label").alias("company"))
    return folded.join(canon, "folded").select("label", "company")


def distinct_lines(staged: DataFrame, least: tuple[str, ...] = ("loaded_at",)) -> DataFrame:
    """One row per (source_file, line_no).

    Staged copies of a line carry the same text, so grouping by every column
    but the load time gives the same rows as de-duplicating on the key, and
    runs as a hash aggregation with map-side combining.  A copy staged again
    later keeps the earliest load time, and the ``least`` value of any other
    column in which copies differ.
    """
    differ = [c for c in least if c in staged.columns]
    if not differ:
        return staged.distinct()
    others = [c for c in staged.columns if c not in differ]
    return staged.groupBy(*others).agg(*[F.min(c).alias(c) for c in differ]).select(*staged.columns)


# Attribute holding the marks of a staged ledger's repeated lines, found once.
REPEATED_LINES = "_ledgerspark_repeated"
# Marks that are sent to every task; a ledger with more repeated lines is shuffled whole.
MARK_LIMIT = 5_000_000


def line_mark() -> Column:
    return F.xxhash64("source_file", "line_no")


def repeated_lines(staged: DataFrame) -> DataFrame:
    """The marks of lines staged more than once, stored on first use.

    Different lines with one mark are found too: a mark says where to look closer."""
    marks = getattr(staged, REPEATED_LINES, None)
    if marks is None:
        every = spread(staged.select(line_mark().alias("mark")), count_lines(staged), "mark")
        marks = materialize(every.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark"))
        setattr(marks, ROW_COUNT, marks.count())
        setattr(staged, REPEATED_LINES, marks)
    return marks


def single_lines(staged: DataFrame, rows: DataFrame, least: tuple[str, ...] = ("loaded_at",)) -> DataFrame:
    """``rows`` of a staged ledger, one per (source_file, line_no) (see ``distinct_lines``).

    Only lines that were staged several times are shuffled; all others stay where they are read."""
    marks = repeated_lines(staged)
    found = getattr(marks, ROW_COUNT)
    if not found:
        return rows
    if found > MARK_LIMIT:
        return distinct_lines(spread(rows, count_lines(staged), "source_file", "line_no"), least)
    repeated, same = F.broadcast(marks), line_mark() == F.col("mark")
    return rows.join(repeated, same, "left_anti").unionByName(distinct_lines(rows.join(repeated, same, "left_semi"), least))


def file_companies(staged: DataFrame, names: DataFrame) -> DataFrame:
    """Company of every distinct staged file (null when its name has none)."""
    files = staged_files(staged).select("source_file", label_of_path(F.col("source_file")).alias("label"))
    return join_small(files, names, "label", "left").select("source_file", "company")


def typed_rows(rows: DataFrame, with_label: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-line derived columns (filled text, canonical keys, date, year,
    exact amount, credit, signed amount, movement flag) and the company
    label of the file, besides the columns to ``keep``; row-local, so it also
    runs on a stream."""
    filled = {c: fill_placeholder(F.col(c)) for c in TEXT_COLUMNS}
    for c in KEY_COLUMNS:
        filled[c] = canonical_key(filled[c])
    entry_date = parse_entry_date(filled["date_raw"])
    amount = parse_amount(filled["amount"])
    credit = is_credit(filled["side"])
    label = [label_of_path(F.col("source_file")).alias("label")] if with_label else []
    typed = rows.select(
        "source_file", "line_no", "loaded_at", *keep, *label,
        *[filled[c].alias(c) for c in TEXT_COLUMNS if c != "amount"],
        F.col("account").alias("account_raw"),
        F.col("amount").alias("amount_text"),
        entry_date.alias("entry_date"),
        F.year(entry_date).alias("year"),
        amount.alias("amount"),
        amount_readable(filled["amount"]).alias("amount_ok"),
        credit.alias("credit"),
    )
    return typed.withColumns({
        "signed": signed(F.col("amount"), F.col("credit")).cast(AMOUNT_TYPE),
        "movement": is_movement(F.col("entry_type")),
        "supplier_account": F.col("account").startswith(SUPPLIER_PREFIX),
    })


def typed_lines(staged: DataFrame, names: DataFrame, prefix: str | None = None, copies: bool = False,
                described: bool = True) -> DataFrame:
    """De-duplicated staged lines with every derived column the reports use;
    with ``copies``, lines staged several times are left for the caller, and
    unless ``described`` the entry text is left out.

    ``prefix`` keeps only accounts beginning with it; the filter is applied to
    the stored text, which is equivalent because a filled placeholder '0'
    never begins with a chart-of-accounts prefix, and so it reaches the scan.
    """
    rows = staged.select(*STAGED_COLUMNS)
    if not described:
        rows = rows.withColumn("description", F.lit(None).cast("string"))
    if prefix is not None:
        rows = rows.where(F.col("account").startswith(prefix))
    if not copies:
        rows = single_lines(staged, rows)
    typed = typed_rows(rows, with_label=False)
    return join_small(typed, file_companies(staged, names), "source_file", "left")


CLEAN_COLUMNS = (
    "source_file", "line_no", "loaded_at", "company", "date_raw", "year", "account",
    "account_key", "description", "document", "entry_type", "side", "amount",
    "credit", "supplier",
)


def clean_ledger(staged: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Typed ledger entries: company, filled text, canonical keys, exact
    amounts (null when unreadable), entry year and credit flag."""
    names = company_names(staged) if names is None else names
    return typed_lines(staged, names).select(*CLEAN_COLUMNS)


def supplier_lines(staged: DataFrame, names: DataFrame | None = None,
                   prefix: str = SUPPLIER_PREFIX, copies: bool = False) -> DataFrame:
    """Typed supplier-account lines of known companies (see ``typed_lines``)."""
    names = company_names(staged) if names is None else names
    # The entry text is never used by the reports; leaving it out keeps the
    # longest column out of the scan and of the de-duplication shuffle.
    return typed_lines(staged, names, prefix, copies, described=False).where(F.col("company").isNotNull())


KEPT_COLUMNS = ("source_file", "line_no", "company", "account", "account_key", "document", "entry_type", "side", "year", "movement",
                "date_raw", "supplier", "signed", "amount_text", "amount_ok")
UNREADABLE_COLUMNS = ("source_file", "line_no", "company", "account", "amount_text")


def keep_lines(lines: DataFrame) -> DataFrame:
    """Write typed supplier lines as a table and read it back: later steps reuse
    it.  The columns are those that the reports and their entries use."""
    return write_table(lines.withColumn("amount_text", F.when(~F.col("amount_ok"), F.col("amount_text"))).select(*KEPT_COLUMNS),
                       "supplier_lines")


def unreadable_lines(kept: DataFrame) -> DataFrame:
    """The supplier lines whose amount cannot be read, with its text."""
    return kept.where(~F.col("amount_ok")).select(*UNREADABLE_COLUMNS)


def document_year_partials(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per company, account, document, year and movement flag, and the columns
    named in ``by``: the signed sum, the line count, unreadable amounts, and the first line in file and
    line order with its supplier and date text.

    Every report is a combination of these groups, so the raw lines are
    aggregated once.
    """
    first = F.struct("source_file", "line_no", "supplier", "date_raw")
    return lines.groupBy(*by, "company", "account_key", "document", "year", "movement").agg(
        F.sum("signed").alias("signed"),
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.when(~F.col("amount_ok"), 1).otherwise(0)).alias("unreadable"),
        F.min(first).alias("first"),
    )


SUMMED_COLUMNS = ("source_file", "line_no", "company", "account_key", "document", "year", "movement", "signed", "amount_ok",
                  "supplier", "date_raw")
INVOICE_KEYS = ("company", "account_key", "document")
YEAR_COLUMNS = ("year", "movement", "signed", "entries", "unreadable", "first")


def line_groups(lines: DataFrame) -> DataFrame:
    """Each line as a document-year group of its own, for jobs that need no sums by document."""
    return lines.select(
        "company", "account_key", "document", "year", "movement", "signed", F.lit(1).cast("bigint").alias("entries"),
        F.when(~F.col("amount_ok"), 1).otherwise(0).cast("bigint").alias("unreadable"),
        F.struct("source_file", "line_no", "supplier", "date_raw").alias("first"))


def nest_years(partials: DataFrame, order: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per company, account and document, with its document-year groups as the list ``years``.

    The columns ``order``, which follow from the keys, are grouped first; those to ``keep`` stand in the list."""
    return partials.groupBy(*order, *INVOICE_KEYS).agg(F.collect_list(F.struct(*YEAR_COLUMNS, *keep)).alias("years")).drop(*order)


# Number of a document, which begins with that of its account.  Sums are grouped by it first: sorting numbers
# spares nearly all comparisons of the keys' texts, and the documents of an account stay next to each other.
NUMBER = "_ledgerspark_number"


def document_number(*account: str) -> Column:
    low = F.hash("document").cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(F.hash(*account).cast("bigint"), 32).bitwiseOR(low)


def document_years(lines: DataFrame, rows: int, single: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """The document-year groups of typed lines, about ``rows`` of them, nested by document.

    All lines of a document meet in one shuffle, in the columns that are summed.  There,
    copies of a line are dropped, unless each is known to be ``single``, and the sums are
    made and nested without another one.  Groups differ in the columns ``by``, too, which
    stand in their lists.
    """
    met = spread(lines.select(*SUMMED_COLUMNS, *by), rows, *INVOICE_KEYS)
    met = (met if single else met.distinct()).withColumn(NUMBER, document_number("company", "account_key"))
    return nest_years(document_year_partials(met, by=(NUMBER, *by)), (NUMBER,), by)


def year_bounds_of(partials: DataFrame) -> DataFrame:
    """Earliest and latest entry year per company, with its line counts."""
    return partials.groupBy("company").agg(
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.sum("entries").alias("rows"),
        F.sum("unreadable").alias("unreadable"),
    )


def clamp_to_data(cutoffs: DataFrame, partials: DataFrame) -> DataFrame:
    """Move each cutoff to the first year at or after it that has lines, so
    an interval whose first year is empty still counts its opening balances."""
    years = partials.where(F.col("year").isNotNull()).select("company", "year").distinct()
    joined = join_small(cutoffs, years, "company", "left").where(
        F.col("year").isNull() | (F.col("year") >= F.col("cutoff")))
    return joined.groupBy("interval_label", "company").agg(
        F.coalesce(F.min("year"), F.first("cutoff")).cast("int").alias("cutoff"))


def interval_cutoffs(bounds: DataFrame, intervals=INTERVALS, strict: bool = False,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per company and interval with its cutoff year and the columns to ``keep``.

    The cutoff is the minimum year for all years and ``max - n + 1`` for the
    latest ``n`` years; it is not moved to a year that has rows.  With
    ``strict`` a company with an unreadable supplier-account amount fails the
    job here; otherwise such lines are quarantined (see ``malformed_amounts``)
    and take part with no amount.
    """
    choices = F.array(*[
        F.struct(F.lit(label).alias("interval_label"), F.lit(years).cast("int").alias("years"))
        for label, years in intervals
    ])
    cutoff = F.coalesce(F.col("max_year") - F.col("i.years") + 1, F.col("min_year"))
    error = F.raise_error(F.concat(
        F.lit("unreadable supplier-account amount in the ledger of company "),
        F.col("company")))
    return bounds.select("company", *keep, "min_year", "max_year", "unreadable",
                         F.explode(choices).alias("i")).select(
        F.col("i.interval_label").alias("interval_label"),
        "company", *keep,
        (F.when(F.col("unreadable") > 0, error).otherwise(cutoff) if strict else cutoff)
        .cast("int").alias("cutoff"),
    )


def in_interval(year: Column, cutoff: Column, movement: Column) -> Column:
    """Kept in an interval: any entry of the cutoff year, and only movement
    entries after it (opening balances are counted once)."""
    return (year == cutoff) | ((year > cutoff) & movement)


@dataclass(frozen=True)
class PreparedLedger:
    """Materialised preparation shared by every report.

    ``lines`` are the typed supplier-account lines (lazy), ``partials`` the
    per-document-year aggregate, ``bounds`` and ``cutoffs`` small per-company
    tables, ``companies`` every company named by a file.  ``documents`` holds
    the partials nested by document, where they were stored so.
    """

    names: DataFrame
    lines: DataFrame
    partials: DataFrame
    bounds: DataFrame
    cutoffs: DataFrame
    companies: DataFrame
    documents: DataFrame | None = None


def prepare(staged: DataFrame, prefix: str = SUPPLIER_PREFIX, intervals=INTERVALS,
            names: DataFrame | None = None, strict: bool = False,
            clamp_cutoff: bool = False, keep: bool = False, summed: bool = True) -> PreparedLedger:
    """Clean, filter, aggregate and cut the staged ledger once for all reports.

    ``strict`` makes an unreadable supplier-account amount fail the job
    instead of being quarantined; ``clamp_cutoff`` moves a cutoff year
    without lines to the first year of the interval that has some; ``keep``
    stores the typed lines, so that the staged ledger is read once and the
    unreadable ones can be delivered beside any report.  Unless ``summed``, the
    lines are not summed by document: jobs over single lines do without."""
    names = materialize(company_names(staged) if names is None else names)
    lines = supplier_lines(staged, names, prefix)
    if keep:
        lines = keep_lines(lines)
    companies = names.select("company").distinct()
    if not summed:
        return prepare_partials(line_groups(lines), names, companies, intervals, strict, lines, clamp_cutoff)
    copies = lines if keep else supplier_lines(staged, names, prefix, copies=True)
    documents = materialize(document_years(copies, count_lines(staged), single=keep))
    partials = documents.select(*INVOICE_KEYS, F.inline("years"))
    prep = prepare_partials(partials, names, companies, intervals, strict, lines, clamp_cutoff)
    return replace(prep, documents=documents)


def prepare_partials(partials: DataFrame, names: DataFrame, companies: DataFrame,
                     intervals=INTERVALS, strict: bool = False,
                     lines: DataFrame | None = None,
                     clamp_cutoff: bool = False) -> PreparedLedger:
    """Shared preparation from an already aggregated document-year table
    (kept by incremental and streaming jobs instead of the raw lines)."""
    bounds = materialize(year_bounds_of(partials))
    cutoffs = interval_cutoffs(bounds, intervals, strict)
    if clamp_cutoff:
        cutoffs = clamp_to_data(cutoffs, partials)
    cutoffs = materialize(cutoffs)
    return PreparedLedger(names, lines, partials, bounds, cutoffs, companies)


def interval_partials(prep: PreparedLedger) -> DataFrame:
    """The document-year groups each interval keeps, tagged with the interval."""
    valid = prep.partials.where(F.col("year").isNotNull())
    joined = join_small(valid, prep.cutoffs, "company")
    return joined.where(in_interval(F.col("year"), F.col("cutoff"), F.col("movement")))


def entries_within(prep: PreparedLedger, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The prepared entries of the accounts or documents ``wanted``, which has a row for each of their intervals.

    A line meets them once, and is repeated for its intervals afterwards."""
    found = wanted.groupBy(*keys).agg(F.collect_list("interval_label").alias("wanted_in"))
    return prepared_entries(replace(prep, lines=prep.lines.join(found, keys)), F.array_contains("wanted_in", F.col("interval_label")))


def prepared_entries(prep: PreparedLedger, wanted: Column | None = None) -> DataFrame:
    """One row per interval and supplier-account line kept in it, if it is ``wanted`` there."""
    valid = prep.lines.where(F.col("year").isNotNull())
    joined = join_small(valid, prep.cutoffs, "company")
    kept = joined.where(in_interval(F.col("year"), F.col("cutoff"), F.col("movement")))
    kept = kept if wanted is None else kept.where(wanted)
    return kept.select(
        "interval_label", "company", "source_file", "line_no", "account_key", "document",
        "entry_type", "year", "cutoff", "date_raw", "supplier", "signed",
    )


# Reference SQL (DuckDB dialect) for the preparation, written independently
# of the DataFrame code above; the tests run it over the same Parquet tables.
# Accent folding uses strip_accents, which matches NFKD folding for the
# accented Latin letters of company names.
CLEAN_LEDGER_CTES = r"""
WITH staged AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM ledger_rows
), files AS (
  SELECT source_file,
         nullif(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^(.*?)\s*-', 1), '') AS company_raw
  FROM (SELECT DISTINCT source_file FROM staged)
), labelled AS (
  SELECT source_file, company_raw,
         array_to_string(list_transform(
           string_split(trim(regexp_replace(company_raw, '\s+', ' ', 'g')), ' '),
           lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label
  FROM files
), canon AS (
  SELECT label, min(label) OVER (PARTITION BY lower(strip_accents(label))) AS company
  FROM (SELECT DISTINCT label FROM labelled WHERE label IS NOT NULL)
), filled AS (
  SELECT s.source_file, s.line_no, s.loaded_at, c.company,
         coalesce(nullif(nullif(date_raw, ''), 'Documento'), '0') AS date_raw,
         coalesce(nullif(nullif(account, ''), 'Documento'), '0') AS account,
         coalesce(nullif(nullif(account_key, ''), 'Documento'), '0') AS account_key,
         coalesce(nullif(nullif(description, ''), 'Documento'), '0') AS description,
         coalesce(nullif(nullif(document, ''), 'Documento'), '0') AS document,
         coalesce(nullif(nullif(entry_type, ''), 'Documento'), '0') AS entry_type,
         coalesce(nullif(nullif(side, ''), 'Documento'), '0') AS side,
         coalesce(nullif(nullif(amount, ''), 'Documento'), '0') AS amount,
         coalesce(nullif(nullif(supplier, ''), 'Documento'), '0') AS supplier
  FROM staged s LEFT JOIN labelled l USING (source_file) LEFT JOIN canon c USING (label)
), clean AS (
  SELECT source_file, line_no, loaded_at, company, date_raw,
         CASE WHEN regexp_full_match(date_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               AND year(try_strptime(date_raw, '%d/%m/%Y')) BETWEEN 1677 AND 2262
              THEN CAST(try_strptime(date_raw, '%d/%m/%Y') AS DATE) END AS entry_date,
         account,
         regexp_replace(account_key, '^\s*\+?0*([0-9]+?)(?:\.0*|(\.[0-9]*[1-9])0*)?\s*$', '\1\2') AS account_key,
         description,
         regexp_replace(document, '^\s*\+?0*([0-9]+?)(?:\.0*|(\.[0-9]*[1-9])0*)?\s*$', '\1\2') AS document,
         regexp_replace(entry_type, '^\s*\+?0*([0-9]+?)(?:\.0*|(\.[0-9]*[1-9])0*)?\s*$', '\1\2') AS entry_type,
         side,
         CASE WHEN trim(replace(amount, ',', '.')) = '' THEN CAST(0 AS DECIMAL(20,4))
              WHEN regexp_full_match(trim(replace(amount, ',', '.')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trim(replace(amount, ',', '.')) AS DECIMAL(20,4)) END AS amount,
         side = 'C' AS credit,
         supplier
  FROM filled
), typed AS (
  SELECT *, CAST(year(entry_date) AS INTEGER) AS year,
         CAST(CASE WHEN credit THEN amount ELSE -amount END AS DECIMAL(20,4)) AS signed,
         left(entry_type, 1) IN ('0', '1') AS movement
  FROM clean
)
"""

PREPARED_ENTRIES_CTES = CLEAN_LEDGER_CTES + r"""
, sup AS (
  SELECT * FROM typed WHERE starts_with(account, '2.1.2.01') AND company IS NOT NULL
), bounds AS (
  SELECT company, min(year) AS min_year, max(year) AS max_year, count(*) AS rows FROM sup GROUP BY company
), intervals(interval_label, n) AS (
  VALUES ('Todos os anos', NULL), ('Ano atual', 1), ('2 últimos anos', 2), ('3 últimos anos', 3)
), cutoffs AS (
  SELECT interval_label, company, CAST(coalesce(max_year - n + 1, min_year) AS INTEGER) AS cutoff
  FROM bounds CROSS JOIN intervals
), entries AS (
  SELECT c.interval_label, c.cutoff, s.*
  FROM sup s JOIN cutoffs c USING (company)
  WHERE s.year = c.cutoff OR (s.year > c.cutoff AND s.movement)
)
"""

CLEAN_LEDGER_SQL = CLEAN_LEDGER_CTES + """
SELECT source_file, line_no, loaded_at, company, date_raw, year, account, account_key,
       description, document, entry_type, side, amount, credit, supplier
FROM typed
"""

YEAR_BOUNDS_SQL = PREPARED_ENTRIES_CTES + """
SELECT company, min_year, max_year, rows FROM bounds
"""

PREPARED_ENTRIES_SQL = PREPARED_ENTRIES_CTES + """
SELECT interval_label, company, source_file, line_no, account_key, document, entry_type,
       year, cutoff, date_raw, supplier, signed
FROM entries
"""

# Reference SQL (DuckDB) for the scalar cleaning steps, one row per distinct
# staged line, read from the stored text before any placeholder fill.
DISTINCT_STAGED_CTE = """
WITH staged AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM ledger_rows
)
"""

PARSE_AMOUNT_SQL = DISTINCT_STAGED_CTE + r"""
, t AS (SELECT source_file, line_no, trim(replace(amount, ',', '.')) AS a FROM staged)
SELECT source_file, line_no,
       CASE WHEN a IS NULL OR a = '' THEN CAST(0 AS DECIMAL(20,4))
            WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(a AS DECIMAL(20,4)) END AS amount,
       coalesce(a = '' OR regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), true) AS ok
FROM t
"""

CANONICAL_KEY_SQL = DISTINCT_STAGED_CTE + r"""
SELECT source_file, line_no,
       regexp_replace(document, '^\s*\+?0*([0-9]+?)(?:\.0*|(\.[0-9]*[1-9])0*)?\s*$', '\1\2') AS document,
       regexp_replace(account_key, '^\s*\+?0*([0-9]+?)(?:\.0*|(\.[0-9]*[1-9])0*)?\s*$', '\1\2') AS account_key,
       regexp_replace(entry_type, '^\s*\+?0*([0-9]+?)(?:\.0*|(\.[0-9]*[1-9])0*)?\s*$', '\1\2') AS entry_type
FROM staged
"""

PARSE_ENTRY_DATE_SQL = DISTINCT_STAGED_CTE + r"""
, d AS (
  SELECT source_file, line_no, date_raw,
         CASE WHEN regexp_full_match(date_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               AND year(try_strptime(date_raw, '%d/%m/%Y')) BETWEEN 1677 AND 2262
              THEN CAST(try_strptime(date_raw, '%d/%m/%Y') AS DATE) END AS entry_date
  FROM staged
)
SELECT source_file, line_no, date_raw, entry_date, CAST(year(entry_date) AS INTEGER) AS year FROM d
"""

FILL_PLACEHOLDERS_SQL = DISTINCT_STAGED_CTE + """
SELECT source_file, line_no,
""" + ",\n".join(
    f"       coalesce(nullif(nullif({c}, ''), 'Documento'), '0') AS {c}"
    for c in ("date_raw", "account", "account_key", "description", "document", "entry_type",
              "side", "amount", "supplier")) + """
FROM staged
"""

FILTER_ACCOUNT_PREFIX_SQL = DISTINCT_STAGED_CTE + """
SELECT source_file, line_no, account FROM staged
WHERE starts_with(coalesce(nullif(nullif(account, ''), 'Documento'), '0'), '2.1.2.01')
"""

SIGNED_AMOUNT_SQL = CLEAN_LEDGER_CTES + """
SELECT source_file, line_no, side, signed FROM typed WHERE starts_with(account, '2.1.2.01')
"""

FILTER_YEAR_INTERVAL_SQL = PREPARED_ENTRIES_CTES + """
SELECT c.interval_label, s.company, s.source_file, s.line_no, s.year, c.cutoff
FROM sup s JOIN cutoffs c USING (company)
WHERE s.year >= c.cutoff
"""

OPENING_BALANCE_ONCE_SQL = PREPARED_ENTRIES_CTES + """
SELECT interval_label, company, source_file, line_no, year, entry_type FROM entries
"""
