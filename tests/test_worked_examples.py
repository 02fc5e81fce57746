"""Small test cases with hand-calculated expected results."""

import json

import pytest

from ludolake.history.changes import catalog_as_of, snapshot_change_feed
from ludolake.models.forecast import online_player_forecast
from ludolake.models.genre import genre_from_tags
from ludolake.plans.curate import curate_files, infer_detail_schema
from ludolake.presets import OWNER_LABELS
from ludolake.quality.snapshots import run_arrival_curve
from ludolake.reports.owners import owner_spikes
from ludolake.reports.pricing import discount_campaigns
from ludolake.reports.votes import daily_vote_flow
from ludolake.reviews.approval import review_waves
from ludolake.tags.columns import WideTags, attach_tags, list_wide_tags, wide_cells
from tests.support import at, day, make_df, get_physical_plan, record, write_tables


def test_review_wave_uses_the_games_other_days_as_baseline(spark, tmp_path):
    votes = [(1, 0, True)] * 7 + [(1, 0, False)] + [(1, 1, False)] * 4 + [(1, 1, None)]
    votes += [(2, day_number, False) for day_number in (0, 1) for _ in range(5)]
    reviews = [
        {"review_id": review_id, "appid": appid, "voted_up": vote}
        | dict.fromkeys(("created_at", "updated_at", "arrived_at"), at(day_number))
        for review_id, (appid, day_number, vote) in enumerate(votes)
    ]

    (wave,) = review_waves(
        spark, write_tables(tmp_path, game_reviews=reviews)
    ).collect()

    # Baseline: 1 negative of 8, smoothed to 2/10. z-score: (4 - 0.8) / sqrt(4 * 0.2 * 0.8) = 4.
    assert wave[:4] == (1, day(1), 4, 4) and wave[4:] == pytest.approx((0.2, 4))


def test_arrival_curve_reports_cumulative_share_of_records_per_run(spark, tmp_path):
    arrivals = {1: at(-1), 2: at(0, 23), 3: at(1, 0), 4: at(3)}
    rows = [
        record(n, 0, n) | {"arrived_at": arrived_at}
        for n, arrived_at in arrivals.items()
    ]
    folder = write_tables(tmp_path, game_records=[*rows, rows[-1], record(5, 1, None)])

    assert sorted(map(tuple, run_arrival_curve(spark, folder).collect())) == [
        (day(0), 0, 2, 0.5),
        (day(0), 1, 1, 0.75),
        (day(0), 3, 1, 1),
        (day(1), 0, 1, 1),
    ]


def test_late_record_is_visible_from_arrival_and_never_overwrites_a_newer_fetch(
    spark, tmp_path
):
    rows = [
        record(1, 0, 1),
        record(2, 1, 1) | {"arrived_at": at(2, 0)},
        record(3, 0, 2) | {"arrived_at": at(3)},
        record(4, 1, 2),
        record(5, 3, None),
    ]

    catalog = catalog_as_of(spark, write_tables(tmp_path, game_records=rows))

    catalog = catalog.select("as_of", "appid", "record_id", "age_days")
    assert sorted(map(tuple, catalog.collect())) == [
        (day(0), 1, 1, 0),
        (day(1), 1, 1, 1),
        (day(1), 2, 4, 0),
        (day(3), 1, 2, 2),
        (day(3), 2, 4, 2),
    ]


def test_change_feed_compares_consecutive_runs_across_a_date_gap(spark, tmp_path):
    rows = [record(1, 0, 1, title="a"), record(2, 0, 2), record(3, 0, 3, ccu=1)]
    rows += [
        record(4, 2, 1, title="A", price=""),
        record(5, 2, 3, ccu=2),
        record(6, 2, 4),
    ]

    feed = snapshot_change_feed(spark, write_tables(tmp_path, game_records=rows))

    assert sorted(map(tuple, feed.collect())) == [
        (day(2), 1, "changed", ["price", "title"], 4, 1),
        (day(2), 2, "removed", [], None, 2),
        (day(2), 4, "added", [], 6, None),
    ]


def test_owner_spikes_skip_unknown_buckets_but_still_flag_their_giveaways(
    spark, tmp_path
):
    states = [(0, "0"), (None, "100.0"), (2, "0"), (3, "100"), (3, "0"), (6, "99")]
    rows = [
        record(
            n,
            n,
            1,
            owners="?" if rank is None else OWNER_LABELS[rank],
            discount=discount,
        )
        for n, (rank, discount) in enumerate(states)
    ]

    spikes = owner_spikes(spark, write_tables(tmp_path, game_records=rows))

    actual = spikes.select(
        "run_date", "previous_run_date", "buckets_gained", "giveaway"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (day(2), day(0), 2, True),
        (day(5), day(4), 3, False),
    ]


def test_campaign_spans_a_missing_run_but_ends_at_an_invalid_discount(spark, tmp_path):
    states = {0: ("10", "900"), 2: ("50", "1000"), 3: ("101", "1"), 4: ("100", "free")}
    rows = [
        record(n, n, 1, discount=pct, price=price) for n, (pct, price) in states.items()
    ]

    campaigns = discount_campaigns(
        spark, write_tables(tmp_path, game_records=[*rows, record(9, 1, 2)])
    )

    assert sorted(map(tuple, campaigns.collect())) == [
        (1, day(0), day(2), 2, 50, 900, False),
        (1, day(4), day(4), 1, 100, None, True),
    ]


def test_lists_non_null_tag_columns_from_each_games_latest_record(spark, tmp_path):
    rows = [
        record(1, 0, 1, tags='{"Old": 1}'),
        record(
            2,
            1,
            1,
            title="x",
            tags='{"Point & Click": 0, "Action": 3, "Unvoted": null}',
        ),
        record(3, 1, 2, tags="[]"),
    ]

    game_tags = list_wide_tags(spark, write_tables(tmp_path, game_records=rows))

    assert sorted(map(tuple, game_tags.collect())) == [
        (1, "x", None, "tag_Action, tag_Point___Click"),
        (2, None, None, ""),
    ]


def test_wide_tags_are_split_into_column_groups_with_a_single_input_scan(
    spark, tmp_path
):
    tags = {1: {"A b": 1, "B": 2, "a-b": 3}, 2: {"C": 4, "c2": 5}, 3: {}}
    rows = [
        record(appid, 0, appid, tags=json.dumps(votes)) for appid, votes in tags.items()
    ]
    games = make_df(spark, "game_records", rows)
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_games = games.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        games.schema,
    )

    wide = WideTags(spark, str(tmp_path)).write(instrumented_games, group_columns=2)

    tag_by_column = {row.column_name: row.tag for row in wide.columns().collect()}
    unpivoted = wide.gather(wide_cells)
    cells = {(row[0], tag_by_column[row[1]], row[2]) for row in unpivoted.collect()}
    groups = [wide.group(index) for index in range(3)]
    assert [(len(group.columns), group.count()) for group in groups] == [
        (3, 3),
        (3, 2),
        (2, 1),
    ]
    assert len({name.lower() for name in tag_by_column}) == 5
    assert cells == {
        (appid, *cell) for appid, votes in tags.items() for cell in votes.items()
    }
    assert (
        attach_tags(games, wide).filter("appid = 2").first().tag_names
        == "tag_C, tag_c2"
    )
    assert rows_read.value == 3 and "tag_C" not in get_physical_plan(unpivoted)


def test_vote_deltas_are_spread_evenly_over_days_between_valid_totals(spark, tmp_path):
    totals = [(0, 10, 4), (1, 11, 4), (1, None, 4), (2, 50, -1), (4, 20, 2), (5, 20, 2)]
    rows = [
        record(record_id, day_number, 1, positive=positive, negative=negative)
        for record_id, (day_number, positive, negative) in enumerate(totals)
    ]
    rows += [*rows, record(9, 0, 2, positive=1, negative=1)]

    flow = daily_vote_flow(spark, write_tables(tmp_path, game_records=rows))

    # Day 1 is skipped: its latest record is invalid and supersedes the earlier valid one.
    interpolated = [(1, day(day_number), 4, 2.5, -0.5) for day_number in range(1, 5)]
    assert sorted(map(tuple, flow.collect())) == [*interpolated, (1, day(5), 1, 0, 0)]


def test_schema_inference_keeps_tags_as_a_string_and_preserves_unknown_fields(
    spark, tmp_path
):
    lines = [
        repr(
            {
                "appid": n,
                "tags": {f"it's }} {n}-{k}": k for k in range(100)},
                "extra": {"a": n},
            }
        )
        for n in range(1000)
    ]
    (tmp_path / "landed").write_text("\n".join(lines))

    schema = infer_detail_schema(spark, str(tmp_path / "landed"))
    curated = curate_files(spark, str(tmp_path / "landed"), str(tmp_path / "curated"))

    assert schema["tags"].dataType.typeName() == "string"
    assert sorted(row.extra.a for row in curated.collect()) == list(range(1000))


def test_predicts_the_rarest_of_many_genres(spark, tmp_path):
    genres = [*range(250), *range(249)]
    rows = [
        record(
            n,
            0,
            5 * n + 1,
            genre=f"g{genre}",
            tags=json.dumps({f"t{genre}": 1, f"u{genre}": 1}),
        )
        for n, genre in enumerate(genres)
    ]
    rows.append(record(999, 0, 5, tags='{"t249": 1, "u249": 1}'))

    games = genre_from_tags(spark, write_tables(tmp_path, game_records=rows))

    assert games.filter("held_out").first().predicted_genre == "g249"


def test_older_history_contributes_to_the_forecast(spark, tmp_path):
    # The last 28 training days split evenly between 9 and 99, so the earlier 35 break the tie.
    players = [99] * 35 + [9] * 7 + [99] * 14 + [9] * 7 + [0] * 7
    rows = [record(n, n, 1, ccu=ccu) for n, ccu in enumerate(players)]

    forecast = online_player_forecast(
        spark, write_tables(tmp_path, game_records=rows)
    ).collect()

    assert [row.forecast_ccu for row in forecast] == pytest.approx([99] * 7, rel=0.3)
