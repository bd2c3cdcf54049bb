"""Reading dump lines and turning record lines into typed rows.

A dump is a text file with one XML element per line: a declaration, a root
open and close tag per file, blank lines and one ``<row Name="value" .../>``
element per record. Records are parsed with Spark's built-in ``from_xml``, so
XML rules decide what is well formed: a cut-off line, a repeated attribute or
a bare ``&`` or ``<`` fails the parse, and such lines are kept visible in a
``corrupt_record`` column instead of being guessed at. Only the attributes a
job needs are given to the parser, so other attributes are never converted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userseg import config, runtime

# A record line starts, after leading white space, with "<row" and white space.
# (?U) makes \s mean Unicode white space, as in most XML tooling.
RECORD_LINE = r"(?U)^\s*<row\s"

# Column that holds a line the XML parser rejected.
CORRUPT = "corrupt_record"
_PARSER_CORRUPT = "_corrupt_record"

# Element that a line is wrapped in for parsing, and the field for text outside its records.
_WRAPPER = "userseg-dump-line"
_TEXT = "_outside_text"

# Tasks per core that keep all cores busy to the end of a scan.
TASKS_PER_CORE = 3

LINE_KINDS = ("blank", "declaration", "root", "record", "malformed", "other")


def table_path(base_dir: str, name: str) -> str:
    """Location of a dump table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet", spread_below: int = 0) -> DataFrame:
    """Read a dump as one row per line in a ``value`` column.

    ``fmt="text"`` reads raw dump files (one element per line) with the text
    source; ``fmt="parquet"`` reads a table that already holds the lines.
    Only ``value`` is read, so a wider table is pruned at the scan.

    Parsing dominates the cost of every job, and a dump stored as one
    unsplittable file is parsed by a single task. With ``spread_below``, a
    dump whose files hold fewer bytes than that is dealt over all cores
    first. A larger Parquet table is dealt out only if it is stored in so few
    pieces that cores would wait for the largest one.
    """
    if fmt == "text":
        lines = spark.read.text(path)
    elif fmt == "parquet":
        lines = spark.read.parquet(path).select("value")
    else:
        raise ValueError(f"unknown line format {fmt!r}")
    tasks = tasks_to_deal(spark, path, fmt, spread_below) if spread_below else 0
    return deal(lines, tasks) if tasks else lines


def deal(lines: DataFrame, tasks: int) -> DataFrame:
    """Spread lines evenly over ``tasks`` tasks by a running number; without one, Spark would first sort all lines."""
    return lines.withColumn("_number", F.monotonically_increasing_id()).repartition(tasks, "_number").drop("_number")


def tasks_to_deal(spark: SparkSession, path: str, fmt: str = "parquet", spread_below: int = config.SPREAD_BELOW_BYTES) -> int:
    """Over how many tasks the lines of a dump should be dealt before they are parsed; 0 to leave them as stored."""
    cores = spark.sparkContext.defaultParallelism
    if runtime.stored_bytes(spark, path) < spread_below:
        return cores
    wanted = TASKS_PER_CORE * cores
    return wanted if fmt == "parquet" and largest_share(spark.read.parquet(path)) > 1 / wanted else 0


def largest_share(table: DataFrame) -> float:
    """The share of a Parquet table's rows that one task of its scan reads, from the row counts that the files state."""
    tasks = table.select().groupBy(F.spark_partition_id()).count()
    most, total = tasks.agg(F.max("count"), F.sum("count")).collect()[0]
    return most / total if total else 0.0


def read_dump(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lines of the dump table ``name`` under ``base_dir``."""
    return read_lines(spark, table_path(base_dir, name), spread_below=config.SPREAD_BELOW_BYTES)


def is_record_line(value: Column) -> Column:
    return value.rlike(RECORD_LINE)


def record_lines(lines: DataFrame) -> DataFrame:
    """Only the lines that look like ``<row`` records, well formed or not."""
    return lines.where(is_record_line(F.col("value")))


def _parser_schema(fields: Sequence[str]) -> T.StructType:
    # A record without any wanted attribute still has to count as one.
    row = T.StructType([T.StructField(f, T.StringType()) for f in fields or ("Id",)])
    return T.StructType(
        [
            T.StructField("row", T.ArrayType(row)),
            T.StructField(_TEXT, T.StringType()),
            T.StructField(_PARSER_CORRUPT, T.StringType()),
        ]
    )


def _parse(value: Column, fields: Sequence[str]) -> Column:
    """Parse a line inside a wrapper, so that whatever follows the record is seen too."""
    options = {
        "attributePrefix": "",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _PARSER_CORRUPT,
        "valueTag": _TEXT,
    }
    wrapped = F.concat(F.lit(f"<{_WRAPPER}>"), value, F.lit(f"</{_WRAPPER}>"))
    # A line that closes the wrapper itself stays unparsed, which counts as malformed.
    return F.when(~value.contains(f"</{_WRAPPER}"), F.from_xml(wrapped, _parser_schema(fields), options))


def _is_corrupt(value: Column, parsed: Column) -> Column:
    """True unless the line is exactly one well-formed record element.

    ``<`` cannot stand in an attribute value, so a line with a second one has
    more than one tag. Only in those few lines are the nodes counted, which
    finds a comment, an instruction or another element beside the record.
    """
    one = F.coalesce(F.size(parsed["row"]) == 1, F.lit(False))
    readable = parsed[_PARSER_CORRUPT].isNull() & one & (F.trim(F.coalesce(parsed[_TEXT], F.lit(""))) == "")
    wrapped = F.concat(F.lit("<line>"), _strip(value), F.lit("</line>"))
    # As bytes, since finding a place by characters walks over the whole line.
    after_first = value.cast("binary").substr(F.instr(value, "<") + 1, F.octet_length(value))
    alone = F.when(~F.contains(after_first, F.lit(b"<")), F.lit(True)).otherwise(
        F.xpath_int(wrapped, F.lit("count(/line/node())")) == 1
    )
    return ~F.when(readable, alone).otherwise(F.lit(False))


def _strip(value: Column) -> Column:
    """Without control characters and spaces at both ends, as the XML reader trims values."""
    return F.regexp_replace(value, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def _parsed_once(value: Column, fields: Sequence[str]) -> Column:
    """``value`` and its parsed struct ``_r``, produced by a generator.

    Filters on parsed attributes (a key is present, a post is a question)
    would otherwise be pushed below the projection that parses, with the
    parse copied into the filter condition and run more than once per line,
    and ahead of any repartitioning of the input. Predicates on a
    generator's output stay above it, so each line is parsed exactly once;
    filters on ``value`` alone still reach the scan.
    """
    return F.inline(F.array(F.struct(value.alias("value"), _parse(value, fields).alias("_r"))))


def _other_spelling(value: Column, fields: Sequence[str]) -> Column:
    """True if the well-formed line may name a wanted attribute in other letter case; only ASCII white space parts attributes."""
    names = "|".join(fields)
    return value.rlike(rf"\s(?iu:{names})(?<!\s(?-iu:{names}))\s*=")


def only_double_quotes(value: Column) -> Column:
    """True only if no attribute of the line has its value in single quotes; may miss unusual lines."""
    quotes = ("='", "= '", "=  ", "\t", "\n", "\r")
    return ~value.contains("'") | ~reduce(or_, [value.contains(q) for q in quotes])


def _spelled_exactly(value: Column, parsed: Column, fields: Sequence[str]) -> Column:
    """True only if every parsed attribute stands in the well-formed line with its exact name; may miss unusual lines.

    ``_other_spelling`` tries each word of a line, which takes as long as
    parsing it. Most lines hold ``Name="value"`` just as it was read, which a
    plain search finds; it starts at a quote, as spaces are too many to try.
    Only a value in single quotes could hold such text itself.
    """
    exact = only_double_quotes(value)
    for name in fields:
        raw = parsed["row"][0][name]
        for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
            raw = F.replace(raw, F.lit(char), F.lit(entity))
        found = [value.contains(F.concat(F.lit(f'{before} {name}="'), raw, F.lit('"'))) for before in ('"', "<row")]
        exact = exact & F.coalesce(found[0] | found[1], F.lit(True))
    return exact


def _exact_value(value: Column, parsed: Column, name: str) -> Column:
    """An attribute whose name is spelled exactly so.

    The XML reader resolves field names like the session's analyzer, which
    ignores case by default, but attribute names are case-sensitive. The few
    lines with another spelling are read by path, which is exact.
    """
    return F.when(F.col("_other"), _strip(F.get(F.xpath(value, F.lit(f"/row/@{name}")), F.lit(0)))).otherwise(
        parsed["row"][0][name]
    )


def parse_records(lines: DataFrame, fields: Sequence[str], keep_line: bool = False) -> DataFrame:
    """Parse record lines into one string column per attribute in ``fields``.

    Values are unescaped and trimmed by the parser; an absent attribute is
    null and an empty one the empty string. A line that is not a well-formed
    element gives nulls and the line itself in ``corrupt_record``. With
    ``keep_line`` the original ``value`` column is kept too.

    The columns come from a generator, like the parse itself: a filter on
    them (a key is present, a post is a question) would otherwise take copies
    of the tests on the whole line, and run them again for each attribute.
    """
    value = F.col("value")
    rec = record_lines(lines).select(_parsed_once(value, fields))
    corrupt = _is_corrupt(value, F.col("_r"))
    rec = rec.select("value", "_r", corrupt.alias("_bad"))
    other = ~F.col("_bad") & ~_spelled_exactly(value, F.col("_r"), fields) & _other_spelling(value, fields)
    rec = rec.select("value", "_r", "_bad", other.alias("_other"))
    cols = [F.when(~F.col("_bad"), _exact_value(value, F.col("_r"), f)).alias(f) for f in fields]
    cols.append(F.when(F.col("_bad"), value).alias(CORRUPT))
    if keep_line:
        cols.insert(0, value)
    return rec.select(F.inline(F.array(F.struct(*cols))))


def ingest_users(lines: DataFrame, fields: Sequence[str] = config.USER_FIELDS) -> DataFrame:
    """Users dump lines to rows of the attributes the users job reads."""
    return parse_records(lines, fields)


def ingest_posts(lines: DataFrame, fields: Sequence[str] = config.POST_FIELDS) -> DataFrame:
    """Posts dump lines to rows of owner, post type and tags."""
    return parse_records(lines, fields)


def well_formed(records: DataFrame) -> DataFrame:
    """Parsed records that passed the XML parser, without the corrupt column."""
    return records.where(F.col(CORRUPT).isNull()).drop(CORRUPT)


# Why a record line failed, tested in this order; the first match wins.
_BAD_ENTITY = r"&(?!(?:lt|gt|amp|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"
_REPEATED_ATTRIBUTE = r"(?U)\s([A-Za-z_:][-\w.:]*)\s*=\s*(?:\"[^\"]*\"|'[^']*').*\s\1\s*="


def corruption_reason(value: Column) -> Column:
    """A short label for why a record line is not well formed.

    Only evaluated on lines the parser already rejected, so the costlier
    patterns run on few lines.
    """
    stripped = F.regexp_replace(value, r"(?U)\s+$", "")
    return (
        F.when(~stripped.endswith(">"), F.lit("cut off"))
        .when(value.rlike(_BAD_ENTITY), F.lit("bare ampersand"))
        .when(value.rlike(_REPEATED_ATTRIBUTE), F.lit("repeated attribute"))
        .when(value.rlike(r"=\s*\"[^\"]*<"), F.lit("bare less-than"))
        .otherwise(F.lit("not well-formed XML"))
    )


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Record lines that are not well-formed XML, with a reason, for quarantine."""
    value = F.col("value")
    parsed = record_lines(lines).select(_parsed_once(value, ()))
    bad = parsed.where(_is_corrupt(value, F.col("_r")))
    return bad.select(value, corruption_reason(value).alias("reason"))


def line_kind(value: Column) -> Column:
    """One of ``LINE_KINDS`` for a dump line, tested on the trimmed line."""
    stripped = F.regexp_replace(value, r"(?U)^\s+|\s+$", "")
    is_corrupt = _is_corrupt(value, _parse(value, ()))
    return (
        F.when(stripped == "", F.lit("blank"))
        .when(stripped.startswith("<?xml"), F.lit("declaration"))
        .when(stripped.isin(*config.ROOT_TAGS), F.lit("root"))
        .when(is_record_line(stripped) & ~is_corrupt, F.lit("record"))
        .when(is_record_line(stripped), F.lit("malformed"))
        .otherwise(F.lit("other"))
    )


def line_report(dumps: dict[str, DataFrame]) -> DataFrame:
    """Count the lines of each kind in each dump, zero counts included.

    ``dumps`` maps a dump name to its lines. ``distinct_lines`` counts
    distinct texts through a SHA-256 digest, so the shuffle carries 32 bytes
    per line rather than lines of up to tens of kilobytes.
    """
    spark = next(iter(dumps.values())).sparkSession
    labelled = None
    for name, lines in dumps.items():
        part = lines.select(F.lit(name).alias("dump"), F.col("value"))
        labelled = part if labelled is None else labelled.unionByName(part)
    counted = (
        labelled.select(
            "dump",
            line_kind(F.col("value")).alias("kind"),
            F.unhex(F.sha2(F.col("value"), 256)).alias("digest"),
        )
        .groupBy("dump", "kind")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("digest").alias("distinct_lines"))
    )
    grid = spark.createDataFrame(
        [(d, k) for d in dumps for k in LINE_KINDS], "dump string, kind string"
    )
    return (
        grid.join(F.broadcast(counted), ["dump", "kind"], "left")
        .select(
            "dump",
            "kind",
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
        )
    )
