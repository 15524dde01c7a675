"""Tests for player reports with no SQL equivalent, using brute force, error bounds or held-out accuracy."""

import logging
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.plans.datasets import BATTING, PEOPLE, SALARIES
from tallyhouse.plans.efficiency.queries import salary_quantiles
from tallyhouse.plans.players import identity, profiles, projections, queries
from tests import brute_force
from tests.support import (
    assert_same_rows,
    batting_line,
    make_raw_df,
    collect_sorted,
    salary_line,
    sql_rows,
)


def load_rosters(data_dir):
    return sql_rows(
        data_dir, "SELECT playerid, yearid || '/' || teamid FROM clean_batting"
    )


def load_standardized_profiles(data_dir):
    rates = ", ".join(
        f"coalesce(sum({name}), 0) / sum(ab)" for name in ("h", "hr", "bb", "so", "sb")
    )
    rows = sql_rows(
        data_dir,
        f"SELECT playerid, {rates} FROM clean_batting GROUP BY 1 HAVING sum(ab) >= 500",
    )
    if not rows:
        return {}
    matrix = np.array([row[1:] for row in rows])
    return dict(
        zip(
            [row[0] for row in rows],
            (matrix - matrix.mean(axis=0)) / matrix.std(axis=0),
        )
    )


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_teammate_components(on_all_tables):
    def check(spark, data_dir):
        assert collect_sorted(
            queries.teammate_components(spark, data_dir)
        ) == brute_force.components(load_rosters(data_dir))

    on_all_tables(check)


def test_identity_clusters(on_all_tables):
    def check(spark, data_dir):
        external_ids = (
            "unnest(['s' || nullif(scoutid, ''), 'r' || nullif(registryid, '')])"
        )
        edges = sql_rows(
            data_dir,
            f"SELECT playerid, {external_ids} FROM people WHERE playerid <> ''",
        )
        assert collect_sorted(
            queries.identity_clusters(spark, data_dir)
        ) == brute_force.components(edges)

    on_all_tables(check)


def test_teammate_degrees(on_all_tables):
    def check(spark, data_dir):
        careers = sql_rows(
            data_dir, "SELECT -sum(hr), playerid FROM clean_batting GROUP BY 2"
        )
        players = [player for _, player in sorted(careers)]
        reachable = {
            row[0]: row
            for row in brute_force.distances(load_rosters(data_dir), players[:10])
        }
        expected = [reachable.get(player, (player, None, None)) for player in players]
        assert_same_rows(queries.teammate_degrees(spark, data_dir).collect(), expected)

    on_all_tables(check)


def test_team_move_rank(on_all_tables):
    def check(spark, data_dir):
        previous_team = (
            "lag(teamid) OVER (PARTITION BY playerid ORDER BY yearid, stint NULLS LAST)"
        )
        transitions = sql_rows(
            data_dir, f"SELECT {previous_team}, teamid FROM clean_batting"
        )
        moves = [
            transition
            for transition in transitions
            if transition[0] not in (None, transition[1])
        ]
        scores = brute_force.page_rank(
            {team for _, team in transitions}, Counter(moves)
        )
        departures = Counter(move[0] for move in moves)
        arrivals = Counter(move[1] for move in moves)
        expected = [
            (team, arrivals[team], departures[team], score)
            for team, score in scores.items()
        ]
        assert_same_rows(queries.team_move_rank(spark, data_dir).collect(), expected)

    on_all_tables(check)


def test_home_run_factors(on_all_tables):
    def check(spark, data_dir):
        rows = sql_rows(
            data_dir, "SELECT playerid, teamid, ab, hr FROM clean_batting WHERE ab > 0"
        )
        rate = sum(row[3] for row in rows) / max(sum(row[2] for row in rows), 1)
        factors, expected = [{}, {}], {}
        for _ in range(10):
            for side, kind in enumerate(["player", "team"]):
                sums = defaultdict(lambda: np.zeros(3))
                for *ids, at_bats, home_runs in rows:
                    sums[ids[side]] += (
                        at_bats,
                        home_runs,
                        at_bats * rate * factors[1 - side].get(ids[1 - side], 1),
                    )
                for entity_id, (at_bats, home_runs, predicted) in sums.items():
                    factors[side][entity_id] = (home_runs + 10) / (predicted + 10)
                    expected[kind, entity_id] = (
                        kind,
                        entity_id,
                        int(at_bats),
                        int(home_runs),
                        factors[side][entity_id],
                    )
        assert_same_rows(
            queries.home_run_factors(spark, data_dir).collect(), expected.values()
        )

    on_all_tables(check)


def test_similar_players_are_exact_nearest_neighbors(on_all_tables):
    def check(spark, data_dir):
        brute_force.assert_nearest_neighbors(
            collect_sorted(queries.similar_players(spark, data_dir)),
            load_standardized_profiles(data_dir),
            5,
        )

    on_all_tables(check)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_archetype_clusters_are_converged_compact_and_deterministic(
    spark, request, folder, caplog
):
    caplog.set_level(logging.INFO, "tallyhouse")
    data_dir = request.getfixturevalue(folder)
    points = load_standardized_profiles(data_dir)
    assignments = dict(
        collect_sorted(
            queries.batter_archetypes(spark, data_dir), "playerid", "archetype"
        )
    )
    assert assignments.keys() == points.keys() and set(assignments.values()) == set(
        range(5)
    )
    for label, size in Counter(assignments.values()).items():
        assert f"Archetype {label} has {size} batters" in caplog.text

    players_by_hr_rate = sorted(points, key=lambda player: (points[player][1], player))
    matrix = np.array([points[player] for player in players_by_hr_rate])
    indices = np.arange(len(points))

    def squared_distances(labels):
        centroids = np.array(
            [matrix[labels == label].mean(axis=0) for label in range(5)]
        )
        return np.square(matrix[:, None] - centroids).sum(axis=2)

    labels = np.array([assignments[player] for player in players_by_hr_rate])
    quintiles = indices * 5 // len(points)
    assert np.mean(squared_distances(labels).argmin(axis=1) == labels) >= 0.99
    assert (
        squared_distances(labels)[indices, labels].sum()
        <= squared_distances(quintiles)[indices, quintiles].sum()
    )
    shuffled = profiles.build_hitting_profiles(
        BATTING.clean(spark, data_dir)
    ).repartition(7)
    assert (
        dict(
            collect_sorted(
                profiles.cluster_archetypes(shuffled), "playerid", "archetype"
            )
        )
        == assignments
    )


@pytest.mark.parametrize(
    "report",
    ["batter_archetypes", "predicted_salaries", "projected_home_runs", "fuzzy_matches"],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, report):
    assert getattr(queries, report)(spark, empty_dir).isEmpty()


def test_distinct_player_estimates_are_within_five_percent(on_all_tables):
    def check(spark, data_dir):
        periods = "unnest(['season', 'decade', 'all']) AS grain, unnest([yearid, yearid // 10 * 10, NULL]) AS since"
        subquery = f"SELECT playerid, {periods} FROM batting WHERE playerid <> '' AND yearid BETWEEN 1800 AND 2100"
        measures = "count(*), count(DISTINCT playerid)"
        counts = sql_rows(
            data_dir, f"SELECT grain, since, {measures} FROM ({subquery}) GROUP BY ALL"
        )
        estimates = {
            row[:3]: row[3]
            for row in queries.distinct_players(spark, data_dir).collect()
        }
        assert estimates == pytest.approx(
            {row[:3]: row[3] for row in counts}, rel=0.05, abs=2
        )

    on_all_tables(check)


def test_salary_quantiles_are_observed_values_within_rank_tolerance(on_all_tables):
    def check(spark, data_dir):
        salaries = dict(
            sql_rows(
                data_dir,
                "SELECT yearid, list(salary ORDER BY salary) FROM clean_salaries GROUP BY 1",
            )
        )
        rows = collect_sorted(salary_quantiles(spark, data_dir))
        assert len(rows) == 6 * len(salaries)
        for season, percentile, count, estimate in rows:
            lower_rank = bisect_left(salaries[season], estimate)
            upper_rank = bisect_right(salaries[season], estimate)
            assert count == len(salaries[season]) and lower_rank < upper_rank
            assert (
                lower_rank / count - 0.005
                <= percentile / 100
                <= upper_rank / count + 0.005
            )

    on_all_tables(check)


def test_predicted_salaries_outperform_linear_baseline_on_held_out_seasons(
    spark, sample_dir, caplog
):
    caplog.set_level(logging.INFO, "tallyhouse")
    examples = sql_rows(
        sample_dir,
        """SELECT pay.playerid, pay.yearid, ab, h, hr, sum(salary) FROM clean_salaries AS pay
        JOIN player_seasons AS record ON record.playerid = pay.playerid AND record.yearid = pay.yearid - 1
        GROUP BY ALL""",
    )
    features = np.array([(1, *row[1:5]) for row in examples])
    log_salary = np.log([row[5] for row in examples])
    test_mask = features[:, 1] > 2021
    baseline = (
        features[test_mask]
        @ np.linalg.lstsq(features[~test_mask], log_salary[~test_mask])[0]
    )

    predictions = collect_sorted(queries.predicted_salaries(spark, sample_dir))
    assert [row[:3] for row in predictions] == sorted(
        (*row[:2], row[5]) for row in examples if row[1] > 2021
    )
    rmse = root_mean_square([np.log(row[3] / row[2]) for row in predictions])
    assert rmse < root_mean_square(baseline - log_salary[test_mask])
    assert caplog.records[-1].args == pytest.approx((2021, rmse, (~test_mask).sum()))


def test_projected_home_runs_outperform_previous_season_baseline(
    spark, large_dir, caplog
):
    caplog.set_level(logging.INFO, "tallyhouse")
    predictions = collect_sorted(queries.projected_home_runs(spark, large_dir))
    select_clause = "SELECT playerid, max(hr) FILTER (yearid = 2023) AS before, max(hr) FILTER (yearid = 2024)"
    expected = sql_rows(
        large_dir,
        f"{select_clause} FROM player_seasons GROUP BY 1 HAVING before IS NOT NULL",
    )
    assert_same_rows([(row[0], row[1], row[3]) for row in predictions], expected)
    previous, projected, actual = np.array(
        [row[1:] for row in predictions if row[3] is not None]
    ).T
    assert projected.min() >= 0
    rmse = root_mean_square(projected - actual)
    baseline_rmse = root_mean_square(previous - actual)
    assert rmse <= 0.9 * baseline_rmse and caplog.records[-1].args == pytest.approx(
        (2024, rmse, baseline_rmse)
    )


def test_predictions_are_finite_and_do_not_leak_future_data(spark, odd_dir):
    batting, salaries, people = (
        dataset.clean(spark, odd_dir) for dataset in (BATTING, SALARIES, PEOPLE)
    )
    perturbed_batting = batting.withColumn(
        "hr", expr("if(yearid >= 2024, hr + 50, hr)")
    )
    perturbed_salaries = salaries.withColumn(
        "salary", expr("if(yearid >= 2024, 7, salary)")
    )

    scenarios = [(batting, salaries), (perturbed_batting, perturbed_salaries)]
    salary_results = [
        projections.predict_salaries(*tables, 2023) for tables in scenarios
    ]
    hr_results = [
        projections.project_home_runs(df, people, 2023)
        for df in (batting, perturbed_batting)
    ]
    for (original, perturbed), column in (
        (salary_results, "predicted_salary"),
        (hr_results, "projected_hr"),
    ):
        predicted = dict(collect_sorted(original, "playerid", column))
        assert len(set(predicted.values())) > 5 and all(
            0 <= value < np.inf for value in predicted.values()
        )
        assert dict(collect_sorted(perturbed, "playerid", column)) == pytest.approx(
            predicted, rel=1e-6
        )


def test_placeholder_id_with_outlier_totals_does_not_affect_projections(
    spark, sample_dir
):
    batting = BATTING.clean(spark, sample_dir)
    people = PEOPLE.clean(spark, sample_dir)
    outliers = [
        batting_line(playerid="unknown", yearid=year, ab=10**6, hr=year % 2 * 10**5)
        for year in (2021, 2022)
    ]
    scenarios = [batting, batting.unionByName(make_raw_df(spark, "batting", outliers))]
    original, with_outliers = (
        projections.project_home_runs(df, people, 2023) for df in scenarios
    )
    expected = dict(collect_sorted(original, "playerid", "projected_hr"))
    assert dict(
        collect_sorted(with_outliers, "playerid", "projected_hr")
    ) == pytest.approx(expected, abs=1e-6)


def test_small_training_set_yields_projections_for_all_players(spark):
    careers = {"ana": (500, 40), "bo": (1500, 80)}
    rows = [
        batting_line(
            playerid=player, yearid=2018 + year, ab=at_bats, hr=home_runs - 5 * year
        )
        for player, (at_bats, home_runs) in careers.items()
        for year in range(6)
    ]
    projected = projections.project_home_runs(
        make_raw_df(spark, "batting", rows), make_raw_df(spark, "people", []), 2023
    )
    assert dict(collect_sorted(projected, "playerid", "projected_hr")) == pytest.approx(
        {"ana": 10, "bo": 50}, abs=0.1
    )


def test_predict_salaries_handles_one_or_zero_training_examples(spark):
    batting = make_raw_df(
        spark, "batting", [batting_line(yearid=year) for year in (2020, 2021)]
    )
    salaries = make_raw_df(
        spark,
        "salaries",
        [salary_line(yearid=year, salary=year) for year in (2021, 2022)],
    )
    assert_same_rows(
        projections.predict_salaries(batting, salaries, 2021).collect(),
        [("ana", 2022, 2022, 2021.0)],
    )
    assert projections.predict_salaries(batting, salaries, 2020).isEmpty()


def test_fuzzy_matching_links_misspellings_but_not_twin_siblings_or_known_pairs(
    spark, cluster_like
):
    # These people are made up for the test.
    person = {
        "namefirst": "Ana",
        "namelast": "Moreno",
        "birthcity": "Elm",
        "height": 70,
        "weight": 170,
    }
    person |= {"birthyear": 1990, "birthmonth": 4, "birthday": 2}
    variations = {
        "a-first": {"scoutid": "s1"},
        "known": {"scoutid": "s1", "namelast": "Morenoo"},
        "accents": {"namelast": "MØRÉN\N{COMBINING TILDE}O", "weight": 180},
        "typo": {"namelast": "Moerno", "birthday": None},
        "renamed": {"namelast": "Quill", "namefirst": None, "namegiven": "Ana Luz"},
        "twin": {"namefirst": "Eva", "weight": 160},
        "namesake": {"birthyear": 1960, "birthcity": "Oak"},
        "neighbor": {"namelast": "Baker", "namefirst": "Ida"},
    }
    variations |= {f"copy{index:02}": {} for index in range(30)}
    people = [
        {**person, **overrides, "playerid": player_id}
        for player_id, overrides in variations.items()
    ]
    blank_records = [{"playerid": "blank1"}, {"playerid": "blank2"}]
    matches = {
        row.playerid: row
        for row in identity.fuzzy_matches(
            make_raw_df(spark, "people", people + blank_records)
        ).collect()
    }
    assert matches.keys() == variations.keys() - {
        "a-first",
        "known",
        "twin",
        "namesake",
        "neighbor",
    }
    assert {row.match_id for row in matches.values()} == {"a-first"}
    assert matches["copy00"].match_weight > matches["renamed"].match_weight


def test_fuzzy_matching_uses_match_weight_and_twin_sibling_does_not_mask_true_match(
    spark,
):
    # These people are made up for the test.
    person = {
        "namefirst": "Jonathan",
        "namelast": "Moreno",
        "birthcity": "Elm",
        "height": 70,
        "weight": 170,
    }
    person |= {"birthyear": 1990, "birthmonth": 4, "birthday": 2}
    variations = {
        "a-twin": {"namefirst": "Edgar"},
        "b-first": {},
        "c-heavier": {"namefirst": "Jonathon", "weight": 171},
        "d-both-misspelt": {"namefirst": "Jonatan", "namelast": "Morenno"},
    }
    people = make_raw_df(
        spark,
        "people",
        [
            {**person, **overrides, "playerid": player_id}
            for player_id, overrides in variations.items()
        ],
    )
    matches = collect_sorted(identity.fuzzy_matches(people), "playerid", "match_id")
    assert matches == [("c-heavier", "b-first"), ("d-both-misspelt", "b-first")]
    assert ("b-first", "a-twin") in collect_sorted(
        identity.fuzzy_matches(people, min_probability=0), "playerid", "match_id"
    )


def test_fuzzy_matching_does_not_truncate_long_names(spark):
    # These people are made up for the test.
    person = {"namefirst": "Ana", "birthcity": "Elm", "height": 70, "weight": 170}
    suffixes = {"a": "xyz", "b": "xz", "c": "qqq"}
    people = [
        {**person, "playerid": player_id, "namelast": "abc" * 1500 + suffix}
        for player_id, suffix in suffixes.items()
    ]
    assert collect_sorted(
        identity.fuzzy_matches(make_raw_df(spark, "people", people)),
        "playerid",
        "match_id",
    ) == [("b", "a")]


def test_fuzzy_matching_recovers_links_when_external_ids_are_masked(spark, sample_dir):
    true_links = sql_rows(
        sample_dir,
        """SELECT a.playerid, b.playerid FROM clean_people AS a JOIN clean_people AS b
        ON a.playerid < b.playerid AND (a.scoutid = b.scoutid OR a.registryid = b.registryid)""",
    )
    masked_people = PEOPLE.raw(spark, sample_dir).withColumns(
        dict.fromkeys(identity.EXTERNAL_ID_COLUMNS, lit(""))
    )
    matches = collect_sorted(
        identity.fuzzy_matches(masked_people), "playerid", "match_id"
    )

    def get_connected_fraction(pairs, edges):
        cluster_ids = {
            row[0]: row[1]
            for row in brute_force.components(
                [(node, edge) for edge in edges for node in edge]
            )
        }
        return np.mean(
            [
                cluster_ids.get(left, left) == cluster_ids.get(right, right)
                for left, right in pairs
            ]
        )

    assert get_connected_fraction(true_links, edges=matches) >= 0.95
    assert get_connected_fraction(matches, edges=true_links) >= 0.9
