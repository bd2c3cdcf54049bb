"""Small made-up dumps shared by the tests. All names and values are invented."""

from __future__ import annotations

USER_LINES = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<users>",
    '  <row Id="1" Reputation="1" CreationDate="2016-12-24T23:59:59.000" LastAccessDate="2016-12-25T01:00:00.000" Views="0" UpVotes="0" DownVotes="0" AccountId="101" />',
    '  <row Id="2" Reputation="101" CreationDate="2008-07-31T14:22:31.287" LastAccessDate="2016-12-15T08:00:00.000" Views="50" UpVotes="10" DownVotes="0" AccountId="102" />',
    '  <row Id="3" Reputation="200" CreationDate="2015-12-25T00:00:00.000" LastAccessDate="2017-01-01T00:00:00.000" Views="100" UpVotes="40" DownVotes="0" AccountId="103" />',
    '  <row Id="4" Reputation="51" Views="" AccountId="104" />',
    '  <row Id="5" Reputation="9999" Views="9" UpVotes="9" DownVotes="9" />',
    "</users>",
]

POST_LINES = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    '  <row Id="1" PostTypeId="1" OwnerUserId="1" Tags="&lt;scala&gt;" />',
    '  <row Id="2" PostTypeId="1" OwnerUserId="1" Tags="&lt;java&gt;" />',
    '  <row Id="3" PostTypeId="1" OwnerUserId="1" Tags="&lt;php&gt;" />',
    '  <row Id="4" PostTypeId="1" OwnerUserId="2" Tags="&lt;Java&gt;&lt;php&gt;&lt;php&gt;" />',
    '  <row Id="5" PostTypeId="1" OwnerUserId="3" Tags="&lt;javascript&gt;" />',
    '  <row Id="6" PostTypeId="2" OwnerUserId="4" />',
    '  <row Id="7" PostTypeId="1" Tags="&lt;java&gt;" />',
    '  <row Id="8" OwnerUserId="5" Tags="&lt;scala&gt;" />',
    '  <row Id="9" PostTypeId="1" OwnerUserId="6" />',
    "</posts>",
]

# Made-up malformed record lines: cut off, a repeated attribute, a bare ampersand.
BAD_USER_LINES = [
    '  <row Id="10" Reputation="5" AccountId="110"',
    '  <row Id="11" Reputation="5" Reputation="6" AccountId="111" />',
    '  <row Id="12" DisplayName="Tom & Jerry" AccountId="112" />',
]


def lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]
