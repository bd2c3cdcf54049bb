from pyspark.sql import functions as F

from helpers import BAD_USER_LINES, POST_LINES, USER_LINES, lines_df
from userseg.operators.records import drop_unkeyed, questions_only, without_answers
from userseg.sources import dump


def test_framing_lines_give_no_record(spark):
    users = dump.ingest_users(lines_df(spark, USER_LINES))
    assert users.count() == 5
    assert users.where(F.col("corrupt_record").isNotNull()).count() == 0


def test_attribute_values_absent_empty_and_trimmed(spark):
    lines = lines_df(spark, ['<row Id="1" Reputation=" 15 " Views="" AccountId="7" />'])
    r = dump.ingest_users(lines).collect()[0]
    assert r["Reputation"] == "15"
    assert r["Views"] == ""
    assert r["UpVotes"] is None
    assert r["AccountId"] == "7"


def test_malformed_lines_are_kept_visible(spark):
    users = dump.ingest_users(lines_df(spark, USER_LINES + BAD_USER_LINES))
    bad = users.where(F.col("corrupt_record").isNotNull())
    assert sorted(r["corrupt_record"] for r in bad.collect()) == sorted(BAD_USER_LINES)
    assert bad.where(F.col("AccountId").isNotNull()).count() == 0
    assert drop_unkeyed(users, "AccountId").count() == 4


def test_corrupt_lines_have_reasons(spark):
    bad = dump.corrupt_lines(lines_df(spark, USER_LINES + BAD_USER_LINES)).collect()
    reasons = {r["value"]: r["reason"] for r in bad}
    assert reasons[BAD_USER_LINES[0]] == "cut off"
    assert reasons[BAD_USER_LINES[1]] == "repeated attribute"
    assert reasons[BAD_USER_LINES[2]] == "bare ampersand"


def test_attribute_names_are_case_sensitive(spark):
    lines = lines_df(spark, ['<row Id="1" views="5" AccountId="9" />', '<row Id="2" Views="7" views="5" AccountId="8" />'])
    got = {r["AccountId"]: r["Views"] for r in dump.ingest_users(lines).collect()}
    assert got["9"] is None
    assert got["8"] == "7"


def test_other_spellings_do_not_leak(spark):
    # Made-up lines: both spellings in either order, and the exact name inside another attribute's text.
    lines = [
        '<row Views="7" views="5" AccountId="1" />',
        '<row views="5" Views=" 7 " AccountId="2" />',
        '<row views="5" AboutMe="my Views = many" AccountId="3" />',
        '<row Views="6" AboutMe="my views = many" AccountId="4" />',
    ]
    got = {r["AccountId"]: r["Views"] for r in dump.ingest_users(lines_df(spark, lines)).collect()}
    assert got == {"1": "7", "2": "7", "3": None, "4": "6"}


def test_a_line_is_one_element_and_nothing_else(spark):
    # Made-up lines with something after or beside the record.
    good = '<row Id="1" AccountId="1" />'
    bad = [f"{good} junk", f"{good}>", f"{good} &", good + good, f"{good}</userseg-dump-line><userseg-dump-line>"]
    parsed = dump.ingest_users(lines_df(spark, [good, f"  {good}  ", *bad])).collect()
    assert [r["corrupt_record"] for r in parsed] == [None, None, *bad]
    assert [r["AccountId"] for r in parsed] == ["1", "1"] + [None] * len(bad)
    report = {r["kind"]: r["lines"] for r in dump.line_report({"users": lines_df(spark, [good, *bad, "<row "])}).collect()}
    assert (report["record"], report["malformed"], report["other"]) == (1, len(bad), 1)


def test_record_line_needs_white_space_after_row(spark):
    lines = lines_df(spark, ['<rowdy Id="1" />', '\t<row\tId="2" AccountId="3" />', "   ", "<users>"])
    assert [r["AccountId"] for r in dump.ingest_users(lines).collect()] == ["3"]


def test_tags_are_unescaped(spark):
    posts = dump.ingest_posts(lines_df(spark, POST_LINES))
    tags = {r["Tags"] for r in posts.collect()}
    assert "<Java><php><php>" in tags


def test_questions_only_rules(spark):
    lines = POST_LINES + [
        '<row Id="20" PostTypeId="" OwnerUserId="7" />',
        '<row Id="21" PostTypeId="01" OwnerUserId="7" />',
        '<row Id="22" PostTypeId="1" OwnerUserId="" />',
    ]
    qs = questions_only(dump.ingest_posts(lines_df(spark, lines)))
    owners = sorted(r["OwnerUserId"] for r in qs.collect())
    assert owners == ["1", "1", "1", "2", "3", "5", "6"]


def test_answers_are_left_out_before_parsing_only_where_they_are_certain(spark):
    # Made-up posts.
    answers = ['<row Id="30" PostTypeId="2" OwnerUserId="8" />', """<row Id="31" Title="it's" PostTypeId="2" OwnerUserId="8" />"""]
    questions = [
        """<row Id="32" Title=' PostTypeId="2"' PostTypeId="1" OwnerUserId="8" />""",
        '<row Id="33" Title=" PostTypeId=&quot;2&quot;" OwnerUserId="8" />',
        '<row Id="34" posttypeid="2" OwnerUserId="8" />',
        '<row Id="35" ParentPostTypeId="2" OwnerUserId="8" />',
    ]
    rest = without_answers(lines_df(spark, answers + questions))
    assert [r["value"] for r in rest.collect()] == questions
    assert questions_only(dump.ingest_posts(rest)).count() == len(questions)


def test_line_report_counts_every_kind(spark):
    users = lines_df(spark, USER_LINES + BAD_USER_LINES + ["", "\t", "junk", USER_LINES[2]])
    posts = lines_df(spark, POST_LINES)
    rep = {(r["dump"], r["kind"]): (r["lines"], r["distinct_lines"]) for r in dump.line_report({"users": users, "posts": posts}).collect()}
    assert len(rep) == 12
    assert rep[("users", "record")] == (6, 5)
    assert rep[("users", "malformed")] == (3, 3)
    assert rep[("users", "blank")] == (2, 2)
    assert rep[("users", "declaration")] == (1, 1)
    assert rep[("users", "root")] == (2, 2)
    assert rep[("users", "other")] == (1, 1)
    assert rep[("posts", "malformed")] == (0, 0)


def test_load_table_writes_table_and_quarantine(spark, scratch):
    from userseg import config
    from userseg.sources import tables

    lines = lines_df(spark, USER_LINES + BAD_USER_LINES)
    table = tables.load_table(lines, config.USER_FIELDS, f"{scratch}/t", f"{scratch}/q")
    assert table.count() == 5
    assert tables.read_quarantine(spark, f"{scratch}/q").count() == 3
    try:
        tables.load_table(lines, config.USER_FIELDS, f"{scratch}/t", f"{scratch}/q2")
    except FileExistsError:
        pass
    else:
        raise AssertionError("an existing table must not be overwritten")


def test_only_a_single_element_is_a_record(spark):
    """Made-up lines: whatever stands beside the record element makes the line malformed."""
    good = ['<row Id="1"/>', '\t<row Id="2"></row>  ', '<row Id="3"><!-- inside --></row>']
    bad = ['<row Id="4"/><junk/>', '<row Id="5"/><!-- c -->', '<row Id="6"/><?pi x?>', '<row Id="7"/><row Id="8"/>']
    lines = lines_df(spark, good + bad)
    got = dump.parse_records(lines, ("Id",)).collect()
    assert [r["Id"] for r in got if r["corrupt_record"] is None] == ["1", "2", "3"]
    assert [r["corrupt_record"] for r in got if r["corrupt_record"] is not None] == bad
    assert sorted(r["value"] for r in dump.corrupt_lines(lines).collect()) == sorted(bad)
    report = {r["kind"]: r["lines"] for r in dump.line_report({"users": lines}).collect()}
    assert (report["record"], report["malformed"]) == (3, 4)


def test_values_are_trimmed_alike_whatever_else_the_line_spells(spark):
    plain = '<row AccountId="&#xA;5&#x9;" />'
    other = '<row AccountId="&#xA;5&#x9;" views="3" />'
    got = dump.parse_records(lines_df(spark, [plain, other]), ("AccountId", "Views")).collect()
    assert [(r["AccountId"], r["Views"]) for r in got] == [("5", None), ("5", None)]


def test_large_dumps_in_few_pieces_are_dealt_out(spark, scratch):
    lines = lines_df(spark, [f'<row Id="{i}" />' for i in range(500)])
    lines.coalesce(1).write.parquet(f"{scratch}/one")
    lines.repartition(50).write.parquet(f"{scratch}/many")
    wanted = dump.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    dealt = dump.read_lines(spark, f"{scratch}/one", spread_below=1)
    assert dealt.rdd.getNumPartitions() == wanted
    assert sorted(dealt.collect()) == sorted(lines.collect())
    small = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "500"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        assert dump.tasks_to_deal(spark, f"{scratch}/many", spread_below=1) == 0
    finally:
        for name in small:
            spark.conf.unset(name)


def test_other_spellings_are_found_behind_quotes_and_entities(spark):
    # Made-up lines: text that looks like an exact attribute, in single quotes or at the end of another value.
    lines = [
        """<row AboutMe='x" Views="5"' views="5" AccountId="1" />""",
        '<row AboutMe=" Views=" views="5" AccountId="2" />',
        '<row Views="&lt;a&gt;&amp;&quot;" views="b" AccountId="3" />',
        """<row AboutMe = 'x" Views="5"' views="5" AccountId="4" />""",
        """<row OldViews="5" AboutMe="it's" views="5" AccountId="5" />""",
    ]
    got = {r["AccountId"]: r["Views"] for r in dump.parse_records(lines_df(spark, lines), ("AccountId", "Views")).collect()}
    assert got == {"1": None, "2": None, "3": '<a>&"', "4": None, "5": None}


def test_dealing_lines_out_neither_sorts_nor_loses_any(spark):
    lines = lines_df(spark, ['<row Id="1" />'] * 600).coalesce(1)
    dealt = dump.deal(lines, 12)
    sizes = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 600
    assert max(r["count"] for r in sizes) < 150
    assert "RoundRobin" not in dealt._jdf.queryExecution().executedPlan().toString()
