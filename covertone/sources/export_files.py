"""Raw post export files, stored one row per physical line.

Each record is 20 comma-separated export fields; quoted fields may hold commas,
doubled quotes and line feeds, so one record can span several lines. A quote
opens a quoted field only where the field begins; inside an unquoted field, as in
``5" nail``, it is text. Records are recovered without reading any file in one task:

1. A line begins either outside or inside a quoted field. Two patterns tell, for
   both cases, which of the two the next line begins in, so a line is a map from
   state to state. Composing these maps line by line gives the state before every
   line: the maps of chunks are composed first (one row each), then each chunk
   composes its own lines in a window partitioned by ``(file_name, chunk)``, so no
   window partition exceeds one chunk.
2. Lines that open and close a record on their own (most of them) are records
   as they are; only the lines of multi-line records are grouped by their first
   line and joined with line feeds.
3. Fields are cut by one regular expression with the same rules, unquoted, and
   validated; invalid records go to the quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covertone.session import cut_lineage
from covertone.sources.tables import broadcast_if_small

# Lines per chunk of the scan for record boundaries.
CHUNK_LINES = 1 << 16

# The inside of a quoted field, and a whole field, whose quotes after the closing
# one are text. Possessive quantifiers keep the matcher iterative on long fields.
_INSIDE = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE}"[^,]*+|(?!")[^,]*+)'
# A line that ends inside a quoted field, if it begins outside one and if inside.
_LEFT_OPEN = rf'^(?:{_FIELD},)*+"{_INSIDE}$'
_STILL_OPEN = rf'^{_INSIDE}(?:$|"[^,]*+,(?:{_FIELD},)*+"{_INSIDE}$)'

# One field after the comma before it; at the end of a file, a quoted field may
# be left open. A comma is put before the record, so that an empty first field is
# found like any other.
FIELD_PATTERN = rf',("{_INSIDE}(?:"[^,]*+|\z)|(?!")[^,]*+)'

EXPORT_WIDTH = 20

INGEST_COLUMNS = ("file_name", "line_no", "outlet", "post_id", "page_id", "message",
                  "description", "likes", "comments", "shares", "link", "posted_at")

INGEST_SCHEMA = """file_name string, line_no bigint, outlet string, post_id string, page_id bigint, message string,
    description string, likes bigint, comments bigint, shares bigint, link string, posted_at timestamp_ntz"""

QUARANTINE_COLUMNS = ("file_name", "line_no", "n_fields", "reason")

QUARANTINE_SCHEMA = "file_name string, line_no bigint, n_fields int, reason string"

_PLAIN_INT = r"^-?[0-9]+$"
_TS_SPACE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_TS_ISO = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\+0000$"


def base_name(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"([^/]*)$", 1)


def plain_int(s: Column) -> Column:
    """``s`` as bigint when it is a plain integer, else null."""
    return F.when(s.rlike(_PLAIN_INT), s.try_cast("bigint"))


def export_timestamp(s: Column) -> Column:
    """Export time text in either format as a wall-clock ``timestamp_ntz``."""
    def parts(pattern):
        return [F.regexp_extract(s, pattern, i).cast("int") for i in range(1, 7)]

    space, iso = parts(_TS_SPACE), parts(_TS_ISO)
    return (F.when(s.rlike(_TS_SPACE), F.try_make_timestamp_ntz(*space))
            .when(s.rlike(_TS_ISO), F.try_make_timestamp_ntz(*iso)))


def unquote(f: Column) -> Column:
    """A quoted field without its quotes and with doubled quotes undone; text behind the closing quote stays."""
    inner = F.regexp_extract(f, rf'^"({_INSIDE})', 1)
    rest = F.substring(f, F.length(inner) + 3, F.length(f))
    return F.when(f.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(f)


def _compose(rows: DataFrame, keys: list[str], order: str, from_outside: str, from_inside: str,
             entry: tuple[bool, ...]) -> DataFrame:
    """For each state in ``entry`` that the first row may begin in, add ``before<i>`` and ``after<i>`` of every row.

    A row's map sends both states to one, keeps them or swaps them. So the state
    after a row is what the last map of the first sort gave, swapped as often as
    swaps came since.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    so_far = window.rowsBetween(Window.unboundedPreceding, 0)
    outside, inside = F.col(from_outside), F.col(from_inside)
    rows = rows.withColumn("_swaps", F.sum((outside & ~inside).cast("int")).over(so_far))
    rows = rows.withColumn("_set", F.last(F.when(outside == inside, F.struct(
        outside.alias("state"), F.col("_swaps").alias("swaps"))), ignorenulls=True).over(so_far))
    for i, state in enumerate(entry):
        begun, since = F.coalesce("_set.state", F.lit(state)), F.col("_swaps") - F.coalesce("_set.swaps", F.lit(0))
        rows = rows.withColumn(f"after{i}", begun != (since % 2 == 1))
        rows = rows.withColumn(f"before{i}", F.lag(f"after{i}", 1, state).over(window))
    return rows.drop("_swaps", "_set")


def _prefix_scan(lines: DataFrame) -> DataFrame:
    """Add ``starts`` (line begins a record), ``ends`` and ``first_line`` (its record's first line).

    Within a chunk all are worked out for a chunk that begins outside and one that
    begins inside a quoted field. One row per chunk then tells which of the two holds.
    """
    local = lines.withColumns({
        "_chunk": F.floor(F.col("line_no") / CHUNK_LINES),
        "_open0": F.col("line").rlike(_LEFT_OPEN), "_open1": F.col("line").rlike(_STILL_OPEN)})
    local = _compose(local, ["file_name", "_chunk"], "line_no", "_open0", "_open1", (False, True))
    so_far = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    local = local.withColumns({
        f"_last{i}": F.max(F.when(~F.col(f"before{i}"), F.col("line_no"))).over(so_far) for i in (0, 1)})
    chunks = local.groupBy("file_name", "_chunk").agg(
        *[F.max_by(f"after{i}", "line_no").alias(f"_end{i}") for i in (0, 1)],
        *[F.max(f"_last{i}").alias(f"_c{i}") for i in (0, 1)])
    chunks = _compose(chunks, ["file_name"], "_chunk", "_end0", "_end1", (False,))
    earlier = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("file_name", "_chunk", F.col("before0").alias("_inside"), F.max(
        F.when(F.col("before0"), F.col("_c1")).otherwise(F.col("_c0"))).over(earlier).alias("_carry"))
    joined = local.join(chunks, ["file_name", "_chunk"])

    def known(name: str) -> Column:
        return F.when(F.col("_inside"), F.col(f"{name}1")).otherwise(F.col(f"{name}0"))

    return joined.withColumns({
        "starts": ~known("before"), "ends": ~known("after"), "first_line": F.coalesce(known("_last"), "_carry")})


def export_records(export_lines: DataFrame) -> DataFrame:
    """Records of the export files: ``file_name, line_no`` (first line), ``record``.

    Includes empty records and header records; carriage returns at line ends
    are removed first.
    """
    line = F.regexp_replace("line", "\r$", "")
    scanned = _prefix_scan(export_lines.select("file_name", "line_no", line.alias("line")))
    single = scanned.where(F.col("starts") & F.col("ends"))
    multi = scanned.where(~(F.col("starts") & F.col("ends")))
    joined = multi.groupBy("file_name", "first_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_l"))
    joined = joined.select("file_name", F.col("first_line").alias("line_no"),
                           F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("record"))
    return single.select("file_name", "line_no", F.col("line").alias("record")).unionByName(joined)


def parsed_records(export_lines: DataFrame) -> DataFrame:
    """Records with their raw ``fields`` and classification flags.

    ``kind`` is 'empty', 'header' or 'record'; for records, ``reason`` is null
    when kept, else 'width' or 'null'.
    """
    recs = export_records(export_lines)
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(FIELD_PATTERN), F.lit(1))
    recs = recs.select("file_name", "line_no", "record", fields.alias("fields"))
    first = F.translate(F.col("fields")[0], '\ufeff"', "")
    kind = (F.when(F.col("record") == "", "empty")
            .when(first == "id", "header").otherwise("record"))
    n = F.size("fields")
    has_null = F.exists("fields", lambda f: (f == "NULL") | (f == '"NULL"'))
    reason = F.when(n != EXPORT_WIDTH, "width").when(has_null, "null")
    return recs.select("file_name", "line_no", "fields", kind.alias("kind"),
                       n.cast("int").alias("n_fields"), reason.alias("reason"))


def typed_records(parsed: DataFrame) -> DataFrame:
    """Kept records as typed columns (without the outlet)."""
    kept = parsed.where((F.col("kind") == "record") & F.col("reason").isNull())

    def f(i):
        return unquote(F.col("fields")[i - 1])

    return kept.select(
        "file_name", "line_no",
        F.translate(F.col("fields")[0], '\ufeff"', "").alias("post_id"),
        plain_int(f(2)).alias("page_id"),
        f(4).alias("message"), f(5).alias("description"),
        plain_int(f(9)).alias("likes"), plain_int(f(10)).alias("comments"),
        plain_int(f(11)).alias("shares"),
        f(18).alias("link"), export_timestamp(f(20)).alias("posted_at"),
        (~(f(9).rlike(_PLAIN_INT) & f(10).rlike(_PLAIN_INT) & f(11).rlike(_PLAIN_INT))).alias("junk_counts"),
    )


def records_from_csv(rows: DataFrame) -> DataFrame:
    """Rows of Spark's CSV reader (``file_name``, ``f1`` and so on, ``_corrupt``) in the form of :func:`parsed_records`.

    The reader numbers no lines, so ``line_no`` is null.
    """
    # The reader gives null for an empty field without quotes.
    values = F.array(*[F.coalesce(f"f{i}", F.lit("")) for i in range(1, EXPORT_WIDTH + 1)])
    # Typed columns take quotes off again; this keeps those within a value.
    fields = F.transform(values, lambda f: F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"')))
    reason = F.when(F.col("_corrupt").isNotNull(), "width").when(F.array_contains(values, "NULL"), "null")
    kind = F.when(F.translate("f1", '\ufeff"', "") == "id", "header").otherwise("record")
    return rows.select("file_name", F.lit(None).cast("long").alias("line_no"), fields.alias("fields"),
                       kind.alias("kind"), reason.alias("reason"))


def manifest_by_file(outlets: DataFrame) -> DataFrame:
    return broadcast_if_small(outlets.select(
        F.col("export_file").alias("_base"), "outlet", F.col("page_id").alias("manifest_page_id")),
        bounded_by=outlets)


def export_ingest(export_lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Kept, typed export records tagged with the outlet of their file (null if unlisted)."""
    return tagged_records(parsed_records(export_lines), outlets)


def tagged_records(parsed: DataFrame, outlets: DataFrame) -> DataFrame:
    typed = typed_records(parsed).withColumn("_base", base_name(F.col("file_name")))
    tagged = typed.join(manifest_by_file(outlets), "_base", "left")
    return tagged.select(*INGEST_COLUMNS)


def kept_and_rejected(export_lines: DataFrame, outlets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ingested and quarantined records of some files; the lines are parsed once for both."""
    parsed = cut_lineage(parsed_records(export_lines))
    kept = typed_records(parsed).withColumn("_base", base_name(F.col("file_name"))) \
        .join(manifest_by_file(outlets), "_base", "left").select(*INGEST_COLUMNS)
    rejected = parsed.where((F.col("kind") == "record") & F.col("reason").isNotNull())
    return kept, rejected.select(*QUARANTINE_COLUMNS)


def export_quarantine(export_lines: DataFrame) -> DataFrame:
    """Every non-empty, non-header record that ingest rejects, with the reason."""
    parsed = parsed_records(export_lines)
    return parsed.where((F.col("kind") == "record") & F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def export_fields_literal(export_lines: DataFrame) -> DataFrame:
    """The original line-by-line comma split, quotes ignored, field shifts included."""
    pieces = F.split(F.col("line"), ",", -1)
    lines = export_lines.select("file_name", "line_no", pieces.alias("p"))
    kept = lines.where((F.size("p") >= 18) & ~F.exists("p", lambda x: x == "NULL"))
    post_id = F.replace(F.replace(F.col("p")[0], F.lit('"\ufeff""'), F.lit("")), F.lit('"""'), F.lit(""))
    return kept.select(
        "file_name", "line_no", post_id.alias("post_id"),
        F.col("p")[3].alias("message"), F.col("p")[4].alias("description"),
        plain_int(F.col("p")[8]).alias("likes"), plain_int(F.col("p")[9]).alias("comments"),
        plain_int(F.col("p")[10]).alias("shares"), F.col("p")[17].alias("link"))


def validation_summary(export_lines: DataFrame) -> DataFrame:
    """Per export file: lines, empty and header records, and kept/rejected/junk counts."""
    counts = [unquote(F.get("fields", F.lit(i))) for i in (8, 9, 10)]
    kept = (F.col("kind") == "record") & F.col("reason").isNull()
    per_record = parsed_records(export_lines).withColumn(
        "junk_counts", kept & ~(counts[0].rlike(_PLAIN_INT) & counts[1].rlike(_PLAIN_INT) & counts[2].rlike(_PLAIN_INT)))
    rec = F.col("kind") == "record"
    counts = per_record.groupBy("file_name").agg(
        F.count_if(F.col("kind") == "empty").alias("empty_lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(rec).alias("records"),
        F.count_if(rec & F.col("reason").isNull()).alias("kept"),
        F.count_if(rec & (F.col("reason") == "width")).alias("rejected_width"),
        F.count_if(rec & (F.col("reason") == "null")).alias("rejected_null"),
        F.count_if(F.coalesce(F.col("junk_counts"), F.lit(False))).alias("junk_counts"))
    lines = export_lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    return lines.join(counts, "file_name", "left").select(
        "file_name", "lines", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
            "empty_lines", "header_lines", "records", "kept", "rejected_width",
            "rejected_null", "junk_counts")])


def outlet_file_tagging(export_lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Each export file's manifest outlet, kept records and records filed under the wrong page."""
    kept = typed_records(parsed_records(export_lines)).withColumn("_base", base_name(F.col("file_name")))
    # Of files outside the manifest no record is misfiled.
    per_file = kept.join(manifest_by_file(outlets), "_base", "left").groupBy("file_name").agg(
        F.count("*").alias("kept"),
        F.count_if(F.col("outlet").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("manifest_page_id"))).alias("misfiled"))
    files = export_lines.select("file_name").distinct().withColumn("_base", base_name(F.col("file_name")))
    out = files.join(manifest_by_file(outlets), "_base", "left").join(per_file, "file_name", "left")
    return out.select(
        "file_name", F.col("_base").alias("base_name"), "outlet",
        F.col("manifest_page_id").alias("page_id"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        F.coalesce("misfiled", F.lit(0)).cast("long").alias("misfiled"))


def duplicate_export_records(ingested: DataFrame) -> DataFrame:
    """Posts exported more than once, and whether all copies agree."""
    compare = [c for c in INGEST_COLUMNS if c not in ("file_name", "line_no", "outlet")]
    agg = ingested.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("files"),
        F.size(F.collect_set(F.struct(*compare))).alias("_variants"))
    return agg.where(F.col("copies") >= 2).select(
        "post_id", "copies", "files", (F.col("_variants") == 1).alias("identical"))


def dump_date(file_name: Column) -> Column:
    """Midnight of the dump date in a path ``dumps/YYYY-MM-DD/...``."""
    d = F.regexp_extract(file_name, r"dumps/(\d{4})-(\d{2})-(\d{2})/", 0)
    parts = [F.regexp_extract(file_name, r"dumps/(\d{4})-(\d{2})-(\d{2})/", i).cast("int") for i in (1, 2, 3)]
    return F.when(d != "", F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)))


UPSERT_COLUMNS = ("post_id", "page_id", "message", "description", "likes", "comments",
                  "shares", "link", "posted_at", "version_time", "source")


def archive_candidates(page_posts: DataFrame) -> DataFrame:
    return page_posts.select(
        "post_id", "page_id", "message", "description",
        F.col("likes_count").alias("likes"), F.col("comments_count").alias("comments"),
        F.col("shares_count").alias("shares"), "link", "posted_at",
        F.col("fetched_at").alias("version_time"), F.lit("archive").alias("source"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"))


def upsert_archive(archive_rows: DataFrame, ingested: DataFrame) -> DataFrame:
    """Merge export records into the archive: newest version per post wins.

    ``archive_rows`` has the columns of :data:`UPSERT_COLUMNS` (a previous merge
    output, or :func:`archive_candidates`). At equal time an export record beats
    an archive row; among exports the greatest (file_name, line_no) wins, so
    merging the same export into its own output changes nothing. One
    aggregation by ``post_id`` with map-side ``max_by``.
    """
    arch = archive_rows.select(*UPSERT_COLUMNS).withColumn("source", F.lit("archive")) \
        .withColumn("file_name", F.lit(None).cast("string")).withColumn("line_no", F.lit(None).cast("bigint"))
    exp = ingested.select(
        "post_id", "page_id", "message", "description", "likes", "comments", "shares", "link",
        "posted_at", dump_date(F.col("file_name")).alias("version_time"),
        F.lit("export").alias("source"), "file_name", "line_no")
    both = arch.unionByName(exp)
    order = F.struct(F.col("version_time"), (F.col("source") == "export").alias("_e"),
                     F.col("file_name"), F.col("line_no"))
    row = F.struct(*[F.col(c) for c in UPSERT_COLUMNS if c != "post_id"])
    merged = both.groupBy("post_id").agg(F.max_by(row, order).alias("r"))
    return merged.select("post_id", "r.*")


# Reference SQL (DuckDB dialect) for the literal comma split, used to test it.
EXPORT_FIELDS_LITERAL_SQL = '''
WITH pieces AS (
  SELECT file_name, line_no, string_split(line, ',') AS p FROM export_lines)
SELECT file_name, line_no,
       replace(replace(p[1], '"' || chr(65279) || '""', ''), '"""', '') AS post_id,
       p[4] AS message, p[5] AS description,
       CASE WHEN regexp_full_match(p[9], '-?[0-9]+') THEN TRY_CAST(p[9] AS BIGINT) END AS likes,
       CASE WHEN regexp_full_match(p[10], '-?[0-9]+') THEN TRY_CAST(p[10] AS BIGINT) END AS comments,
       CASE WHEN regexp_full_match(p[11], '-?[0-9]+') THEN TRY_CAST(p[11] AS BIGINT) END AS shares,
       p[18] AS link
FROM pieces
WHERE len(p) >= 18 AND NOT list_contains(p, 'NULL')
'''
