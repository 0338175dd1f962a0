"""Tests for rule validity intervals and URL filtering as of each capture's fetch time. All URLs are synthetic."""

import random

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, utc_timestamp, make_df
from tickloom.llm.url_filter import apply_url_rules, build_validity_intervals

CAPTURE_SCHEMA = {"url": "string", "fetched_at": "timestamp"}
CHANGE_SCHEMA = {
    "pattern": "string",
    "action": "string",
    "category": "string",
    "effective_at": "timestamp",
    "expires_at": "timestamp",
}


def day_start(day):
    return utc_timestamp("00:00", day)


def test_rule_changes_produce_non_overlapping_intervals(spark):
    changes = [
        ("a.test", "block", "spam", None, None),
        ("https://A.test./", "remove", None, day_start(3), None),
        ("a.test", "allow", "fine", day_start(5), None),
        ("a.test", None, "fraud", day_start(5), day_start(7)),
        ("a.test", None, "fraud", day_start(5), day_start(7)),
        ("a.test", " Allow", None, day_start(9), day_start(20)),
        ("a.test", "block", "spam", day_start(11), None),
        ("b.test", "block", "void", day_start(4), day_start(2)),
        (None, "block", "nothing", day_start(1), None),
    ]
    expected = [
        ("a.test", "block", "spam", None, day_start(3)),
        ("a.test", "block", "fraud", day_start(5), day_start(7)),
        ("a.test", "allow", None, day_start(9), day_start(11)),
        ("a.test", "block", "spam", day_start(11), None),
    ]
    assert_rows_equal(
        build_validity_intervals(make_df(spark, CHANGE_SCHEMA, changes)), expected
    )


def test_handles_obfuscated_and_edge_case_urls(spark):
    changes = [
        ("bad.test", "block", "site", day_start(2), day_start(9)),
        ("bad.test/help", "allow", "help", day_start(2), None),
        ("host.test/~a+b/ads", "block", "ads", day_start(2), None),
        ("[::1]", "block", "local", None, None),
    ]
    expected = [
        ("HTTPS://good.test@WWW.Bad.Test.:8080?x=/help", day_start(2), False, "site"),
        ("bad.test", day_start(9), True, None),
        ("bad.test", day_start(1), True, None),
        ("http://notbad.test/bad.test", day_start(3), True, None),
        ("http://bad.test@good.test/", day_start(3), True, None),
        ("http://bad.test\\@good.test/", day_start(3), False, "site"),
        ("http:\\\\bad.test\\x", day_start(3), False, "site"),
        ("HTTP:/bad.test", day_start(3), False, "site"),
        ("https:///bad.test", day_start(3), False, "site"),
        ("\n ht\ttp://b\nad.test \x00", day_start(3), False, "site"),
        ("http://%42ad%2Etest/", day_start(3), False, "site"),
        ("ftp://www．bad。test/", day_start(3), False, "site"),
        ("file:///bad.test", day_start(3), True, None),
        ("http://host.test/%7Ea+b/%61ds/%FF/100%", day_start(3), False, "ads"),
        ("http://bad.test/" + " " * 200_000 + "x", day_start(3), False, "site"),
        ("http://bad.test/help/more#top", day_start(3), True, "help"),
        ("http://bad.test/helpless", day_start(3), False, "site"),
        ("http://bad.test/helpless", day_start(3), False, "site"),
        ("http://bad.test/help/../../x", day_start(3), False, "site"),
        ("http://bad.test/100%", day_start(3), False, "site"),
        ("//host.test/./%7Ea+b//ads/1", None, False, "ads"),
        ("http://[::1]:80/", day_start(3), False, "local"),
        (
            "http://" + "x." * 20_000 + "bad.test" + "/y" * 20_000,
            day_start(3),
            False,
            "site",
        ),
        ("bad.test", None, True, None),
        ("", day_start(3), True, None),
        (None, None, True, None),
    ]
    captures_df = with_conflicting_columns(
        make_df(spark, CAPTURE_SCHEMA, [row[:2] for row in expected])
    )
    result_df = apply_url_rules(captures_df, make_df(spark, CHANGE_SCHEMA, changes))
    assert_rows_equal(
        result_df.select(*CAPTURE_SCHEMA, "kept", "category", "time"),
        [(*row, "mine") for row in expected],
    )


@pytest.mark.usefixtures("many_blocks")
def test_results_match_changelog_replay_for_each_capture(spark):
    rng = random.Random(1)
    patterns = [
        (host, path)
        for host in ("a.test", "b.a.test", "c.b.a.test")
        for path in ("", "/x", "/x/y")
    ]
    changes = [
        (
            host + path,
            rng.choice(["block", "allow", "remove"]),
            "any",
            day_start(start),
            rng.choice([None, day_start(start + 3)]),
        )
        for host, path in patterns
        for start in sorted(rng.sample(range(2, 25), 4))
    ]
    captures = [
        (host, path, day_start(day)) for host, path in patterns for day in range(1, 29)
    ]

    def replay_changes(host, path, fetched_at):
        latest_rules = {
            pattern: (action, expiry)
            for pattern, action, _, start, expiry in changes
            if start <= fetched_at
        }
        for pattern in (
            parts[0] + parts[1]
            for parts in reversed(patterns)
            if host.endswith(parts[0]) and path.startswith(parts[1])
        ):
            action, expiry = latest_rules.get(pattern, ("remove", None))
            if action != "remove" and (expiry is None or fetched_at < expiry):
                return action == "allow", pattern
        return True, None

    captures_df = make_df(
        spark,
        CAPTURE_SCHEMA,
        [(host + path, fetched_at) for host, path, fetched_at in captures],
    )
    result_df = apply_url_rules(
        captures_df, make_df(spark, CHANGE_SCHEMA, changes)
    ).select(*CAPTURE_SCHEMA, "kept", "pattern")
    assert_rows_equal(
        result_df,
        [
            (host + path, fetched_at, *replay_changes(host, path, fetched_at))
            for host, path, fetched_at in captures
        ],
    )


def test_handles_empty_rules_and_empty_captures(spark):
    capture = ("http://a.test", day_start(1))
    change = ("a.test", "block", None, None, None)
    assert_rows_equal(
        apply_url_rules(
            make_df(spark, CAPTURE_SCHEMA, [capture]), make_df(spark, CHANGE_SCHEMA, [])
        ).select("kept"),
        [(True,)],
    )
    assert apply_url_rules(
        make_df(spark, CAPTURE_SCHEMA, []), make_df(spark, CHANGE_SCHEMA, [change])
    ).isEmpty()
