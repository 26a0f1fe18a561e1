"""Tests for the models on held-out courses, known patterns and catalogs too small to train on.

The catalogs with known patterns are synthetic test data.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random
from statistics import mean, median

import pytest

from courselens import open_catalog, queries, specifications
from courselens.models.categories import suggest_categories
from courselens.models.durations import estimate_durations
from courselens.models.topics import course_topic_groups
from courselens.models.trail_suggestions import suggest_trail_courses
from courselens.session import apply_runtime_defaults
from courselens.sources.schemas import SCHEMAS
from tests.support import (
    to_multiset,
    run_sql,
    measure_shuffle_write,
    run_spec_query,
    write_tables,
)

LABELS = {
    "category": """
        SELECT channel_id, min(first_entry) FILTER (first_entry NOT IN ('', 'null')) AS label
        FROM (
            SELECT *, split_part(channel_categories, ';', 1).lower().replace('criar: ', '').trim(' ') AS first_entry
            FROM assignments
        ) GROUP BY channel_id""",
    "minutes": f"SELECT channel_id, max(minutes) AS label FROM ({specifications.build_sql_statement('channel_rows')}) GROUP BY 1",
}


def read_labelled_courses(data_dir, label):
    """Return each course with its label and its train/test split by creation date, or 'unlabelled'."""
    return to_multiset(
        run_sql(
            data_dir,
            f"""
            SELECT channel_id, label, CASE
                WHEN label IS NULL THEN 'unlabelled' WHEN min(created_on) >= '2023-07-01' THEN 'test' ELSE 'train' END
            FROM ({specifications.build_sql_statement("all_courses")})
            LEFT JOIN ({LABELS[label]}) USING (channel_id)
            LEFT JOIN ({specifications.build_sql_statement("channel_rows")}) USING (channel_id)
            GROUP BY channel_id, label""",
        )
    )


def write_course_exports(data_dir, courses, certificates=()):
    """Write export tables from (channel id, name, category, duration, creation date, content names) tuples."""
    return write_tables(
        data_dir,
        {
            "channels": [
                (key, None, name, None, duration, None, created_on, None, None, None)
                for key, name, _, duration, created_on, _ in courses
            ],
            "assignments": [
                (key, None, name, None, category, "NULL", item, item)
                for key, name, category, _, _, items in courses
                for item in items
            ],
            "certificates": list(certificates),
        },
    )


def word(number, ending=""):
    """Return a unique synthetic word for the given number."""
    return (
        "z" + "".join(chr(ord("a") + int(digit)) for digit in f"{number:04d}") + ending
    )


def test_category_model_beats_majority_baseline_on_held_out_courses(spark, sample_dir):
    result = suggest_categories(open_catalog(spark, sample_dir))
    rows = result.predictions.collect()
    assert to_multiset(row[:3] for row in rows) == read_labelled_courses(
        sample_dir, "category"
    )
    train_label_counts = Counter(row.label for row in rows if row.row_role == "train")
    held_out = [row for row in rows if row.row_role == "test"]
    assert {row.predicted for row in rows} <= set(train_label_counts)
    assert result.score == pytest.approx(
        mean(row.predicted == row.label for row in held_out)
    )
    assert result.baseline == pytest.approx(
        mean(train_label_counts.most_common(1)[0][0] == row.label for row in held_out)
    )
    assert result.score >= result.baseline + 0.5


def test_duration_model_beats_median_baseline_on_held_out_courses(spark, sample_dir):
    result = estimate_durations(open_catalog(spark, sample_dir))
    rows = result.predictions.collect()
    assert to_multiset(row[:3] for row in rows) == read_labelled_courses(
        sample_dir, "minutes"
    )
    train_median = median(
        row.duration_minutes for row in rows if row.row_role == "train"
    )
    held_out = [row for row in rows if row.row_role == "test"]
    assert result.score == pytest.approx(
        mean(abs(row.predicted_minutes - row.duration_minutes) for row in held_out)
    )
    assert result.baseline == pytest.approx(
        mean(abs(train_median - row.duration_minutes) for row in held_out)
    )
    assert result.score <= 0.5 * result.baseline


def test_every_course_in_messy_catalog_gets_valid_prediction(spark, messy_dir):
    catalog = open_catalog(spark, messy_dir)
    categories, durations = (
        model(catalog).predictions.collect()
        for model in (suggest_categories, estimate_durations)
    )
    assert to_multiset(row[:3] for row in categories) == read_labelled_courses(
        messy_dir, "category"
    )
    assert to_multiset(row[:3] for row in durations) == read_labelled_courses(
        messy_dir, "minutes"
    )
    assert {row.predicted for row in categories} <= {
        row.label for row in categories if row.row_role == "train"
    }
    assert all(0 <= row.predicted_minutes < math.inf for row in durations)


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    train_courses = [("old", "1", "A", "01:00", "2022-01-01", [None])]
    test_courses = [
        (f"new {n}", "Frete", "B", "09:00", "2023-07-01", ["Vídeo 1", "Vídeo 2"])
        for n in range(12)
    ]
    catalog = open_catalog(
        spark, write_course_exports(tmp_path, train_courses + test_courses)
    )
    assert {
        row.predicted for row in suggest_categories(catalog).predictions.collect()
    } == {"a"}
    minutes = [
        row.predicted_minutes
        for row in estimate_durations(catalog).predictions.collect()
    ]
    assert minutes == pytest.approx([60] * 13)


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    catalog = open_catalog(
        spark,
        write_course_exports(
            tmp_path, [("c", "Frete", "A", "01:00", "2024-01-01", ["Aula"])]
        ),
    )
    assert to_multiset(suggest_categories(catalog).predictions) == to_multiset(
        [("c", "a", "test", None)]
    )
    assert to_multiset(estimate_durations(catalog).predictions) == to_multiset(
        [("c", 60, "test", None)]
    )


def test_courses_without_shared_words_get_category_but_no_topic(spark, tmp_path):
    courses = [
        (key, key, category, None, None, [None])
        for key, category in [("1", "A"), ("2", "B"), ("3", "B")]
    ]
    catalog = open_catalog(spark, write_course_exports(tmp_path, courses))
    assert {
        row.predicted for row in suggest_categories(catalog).predictions.collect()
    } == {"b"}
    assert to_multiset(course_topic_groups(catalog)) == to_multiset(
        (key, key, None, None, 1) for key in "123"
    )


def test_predicted_category_is_naive_bayes_argmax_even_without_word_overlap(
    spark, tmp_path
):
    rng = Random(3)
    class_sizes = {"a": 60, "b": 9, "c": 9, "d": 2, "e": 1}
    train_rows = [
        (
            label,
            {
                word(20 * class_index + rng.randrange(30))
                for _ in range(1 + class_index)
            },
        )
        for class_index, label in enumerate(class_sizes)
        for _ in range(class_sizes[label])
    ]
    term_counts = {
        label: Counter(
            term
            for row_label, terms in train_rows
            if row_label == label
            for term in terms
        )
        for label in class_sizes
    }
    vocabulary = sorted(set().union(*term_counts.values()))
    rows = train_rows + [
        (None, set(rng.sample(vocabulary, rng.randint(1, 6)))) for _ in range(200)
    ]

    def joint_log_likelihood(label, terms):
        smoothed_total = term_counts[label].total() + 0.5 * len(vocabulary)
        return math.log(class_sizes[label]) + sum(
            math.log((term_counts[label][term] + 0.5) / smoothed_total)
            for term in terms
        )

    courses = [
        (str(key), " ".join(terms), label, None, None, [None])
        for key, (label, terms) in enumerate(rows)
    ]
    predictions = suggest_categories(
        open_catalog(spark, write_course_exports(tmp_path, courses))
    ).predictions.collect()
    label_terms_pairs = [
        (row.predicted, rows[int(row.channel_id)][1]) for row in predictions
    ]
    max_scores = [
        max(joint_log_likelihood(label, terms) for label in class_sizes)
        for _, terms in label_terms_pairs
    ]
    assert [joint_log_likelihood(*pair) for pair in label_terms_pairs] == pytest.approx(
        max_scores, abs=1e-4
    )
    assert any(
        terms.isdisjoint(term_counts[label]) for label, terms in label_terms_pairs
    )


def test_common_words_are_not_shuffled_once_per_category(
    spark, hot_spark, cluster_spark, tmp_path
):
    rng = Random(4)
    num_categories = 20
    predictions = []
    documents = [
        [*rng.sample(range(24), 16), 100 + rng.randrange(300)] for _ in range(1500)
    ]
    courses = [
        (
            str(key),
            " ".join(map(word, word_ids)),
            word(key % num_categories),
            None,
            None,
            [None],
        )
        for key, word_ids in enumerate(documents)
    ]
    data_dir = write_course_exports(tmp_path, courses)
    shuffle_session = apply_runtime_defaults(spark.newSession())
    shuffle_session.conf.set("spark.sql.shuffle.partitions", "32")
    shuffle_records, _ = measure_shuffle_write(
        shuffle_session,
        lambda: predictions.extend(
            queries.suggest_categories(shuffle_session, data_dir).collect()
        ),
    )
    assert shuffle_records < sum(map(len, documents)) * num_categories / 4
    # cluster_spark can broadcast only part of the model, and hot_spark cannot broadcast any of it.
    for session in cluster_spark, hot_spark:
        assert to_multiset(
            queries.suggest_categories(session, data_dir)
        ) == to_multiset(predictions)


def test_courses_with_identical_words_share_one_topic(spark, tmp_path):
    courses = [
        (f"c{number}", "Frete", None, None, None, ["Aula"]) for number in range(8)
    ]
    topics_df = course_topic_groups(
        open_catalog(spark, write_course_exports(tmp_path, courses))
    )
    assert to_multiset(topics_df.select("topic_terms", "topic_size")) == {
        ("frete", 8): 8
    }


def test_unsupervised_topics_align_with_category_labels(spark, sample_dir):
    categories = {
        course: label
        for course, label, _ in read_labelled_courses(sample_dir, "category")
    }
    rows = course_topic_groups(open_catalog(spark, sample_dir)).collect()
    assert sorted(row.channel_id for row in rows) == sorted(categories)
    topic_sizes = Counter(row.topic_id for row in rows)
    label_counts_by_topic = defaultdict(Counter)
    assert all(row.topic_size == topic_sizes[row.topic_id] for row in rows)
    for row in rows:
        if categories[row.channel_id]:
            label_counts_by_topic[row.topic_id][categories[row.channel_id]] += 1
    purity = sum(
        max(counts.values()) for counts in label_counts_by_topic.values()
    ) / sum(counts.total() for counts in label_counts_by_topic.values())
    assert purity >= 0.6


def test_suggestions_use_learner_history_and_downweight_mandatory_course(
    any_spark, tmp_path
):
    items_by_course = {
        "a": ["A"],
        "copy of a": ["A"],
        "b": ["B"],
        "copy of b": ["B"],
        "mandatory": ["M"],
        "apart": ["X"],
    }
    courses = [
        (key, key, None, None, None, items)
        for key, items in (items_by_course | {"TR x": ["A"]}).items()
    ]
    histories = [
        ["a", "b", "mandatory"],
        ["a", "b"],
        ["copy of a", "copy of b", "mandatory"],
    ]
    histories += [["apart", "mandatory"]] * 20
    certificates = [
        (key, f"u{learner}", f"2023-01-0{day}")
        for learner, history in enumerate(histories)
        for day, key in enumerate(history, 1)
    ]
    certificates += [
        (key, missing_user_id, None)
        for key in ("a", "apart")
        for missing_user_id in (None, "", "NULL")
    ]
    suggestions_df = suggest_trail_courses(
        open_catalog(any_spark, write_course_exports(tmp_path, courses, certificates))
    )
    assert to_multiset(suggestions_df.drop("score")) == to_multiset(
        [("TR x", 1, "b", "a"), ("TR x", 2, "mandatory", "a")]
    )


def test_suggestions_recover_courses_held_out_from_trails(spark, sample_dir, tmp_path):
    table_names = ("assignments", "certificates")
    tables = {
        name: list(to_multiset(run_sql(sample_dir, f"FROM {name}")).elements())
        for name in table_names
    }
    popularity = Counter(row[0] for row in tables["certificates"])
    courses_by_trail = defaultdict(list)
    items_by_channel = defaultdict(set)
    for trail, course, _, _, coverage in to_multiset(
        run_spec_query(sample_dir, "trail_course_coverage")
    ):
        if coverage == 1 and popularity[course]:
            courses_by_trail[trail].append(course)
    for channel, item in to_multiset(run_spec_query(sample_dir, "taught")):
        items_by_channel[channel].add(item)
    held_out = {
        trail: min(courses)
        for trail, courses in courses_by_trail.items()
        if len(courses) > 1
    }
    content_id_index = SCHEMAS["assignments"].names.index("content_id")
    tables["assignments"] = [
        row
        for row in tables["assignments"]
        if row[0] not in held_out
        or row[content_id_index] not in items_by_channel[held_out[row[0]]]
    ]

    suggestions = defaultdict(list)
    for row in suggest_trail_courses(
        open_catalog(spark, write_tables(tmp_path, tables))
    ).collect():
        suggestions[row.trail_id].append(items_by_channel[row.course_id])
    most_popular = [items_by_channel[course] for course, _ in popularity.most_common(5)]
    hit_rate = mean(
        items_by_channel[course] in suggestions[trail]
        for trail, course in held_out.items()
    )
    assert len(held_out) > 30
    assert hit_rate >= 0.25 + mean(
        items_by_channel[course] in most_popular for course in held_out.values()
    )


@pytest.mark.parametrize(
    "model",
    [
        suggest_categories,
        estimate_durations,
        course_topic_groups,
        suggest_trail_courses,
    ],
)
def test_empty_catalog_returns_no_rows(spark, empty_dir, model):
    result = model(open_catalog(spark, empty_dir))
    assert getattr(result, "predictions", result).isEmpty()


def test_predicts_600_categories_and_reports_score_in_column_metadata(spark, tmp_path):
    courses = [
        (
            f"c{number} {day}",
            f"Curso {word(number)}",
            f"area {number}",
            None,
            day,
            ["Aula"],
        )
        for number in range(600)
        for day in ("2022-01-01", "2024-01-01")
    ]
    predictions_df = queries.suggest_categories(
        spark, write_course_exports(tmp_path, courses)
    )
    assert predictions_df.filter("predicted = label").count() == 1200
    expected_metadata = {
        "metric": "category accuracy",
        "test_rows": 600,
        "score": 1.0,
        "baseline": pytest.approx(1 / 600),
    }
    assert predictions_df.schema["predicted"].metadata == expected_metadata


def test_finds_one_topic_for_each_of_800_small_subjects(spark, tmp_path):
    rng = Random(1)
    sizes = {subject: 2 + subject % 4 for subject in range(800)}
    prefixes = ["Curso básico", "Guia prático", "Oficina", "Noções"]
    courses = [
        (
            f"{subject}/{n}",
            f"{rng.choice(prefixes)} {word(subject)} {word(subject, 'y')}",
            None,
            None,
            None,
            ["a"],
        )
        for subject, size in sizes.items()
        for n in range(size)
    ]
    topics_df = course_topic_groups(
        open_catalog(spark, write_course_exports(tmp_path, courses))
    )
    assert to_multiset(
        topics_df.select("channel_id", "topic_id", "topic_size")
    ) == to_multiset(
        (f"{subject}/{n}", f"{subject}/0", size)
        for subject, size in sizes.items()
        for n in range(size)
    )


@pytest.mark.parametrize(
    "query", [queries.course_topic_groups, queries.suggest_categories]
)
def test_results_do_not_depend_on_partitioning(spark, sample_dir, query):
    other_session = apply_runtime_defaults(spark.newSession())
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert to_multiset(query(spark, sample_dir)) == to_multiset(
        query(other_session, sample_dir)
    )


def test_duration_model_learns_40_item_types_from_any_position_in_name(spark, tmp_path):
    rng, courses = Random(2), []
    for number in range(700):
        item_types = rng.choices(range(40), k=rng.randint(1, 6))
        names = [
            f"Parte {number}.{position} do módulo: {word(item_type)}"
            for position, item_type in enumerate(item_types)
        ]
        duration = "{:02d}:{:02d}".format(
            *divmod(sum(5 + 3 * item_type for item_type in item_types), 60)
        )
        courses.append(
            (
                f"c{number}",
                "Curso",
                None,
                duration,
                "2022-01-01" if number < 600 else "2024-01-01",
                names,
            )
        )
    result = estimate_durations(
        open_catalog(spark, write_course_exports(tmp_path, courses))
    )
    assert result.score < 2 < 100 < result.baseline


def test_suggests_course_completed_ten_steps_later(any_spark, tmp_path):
    histories = [
        ["a", *(f"own {learner}.{step}" for step in range(9)), "far"]
        for learner in range(4)
    ]
    courses = [
        (key, key, None, None, None, [key])
        for key in {key for history in histories for key in history}
    ]
    certificates = [
        (key, f"u{learner}", f"2023-01-{day}")
        for learner, history in enumerate(histories)
        for day, key in enumerate(history, 10)
    ]
    data_dir = write_course_exports(
        tmp_path, [*courses, ("TR x", "TR x", None, None, None, ["a"])], certificates
    )
    assert to_multiset(
        suggest_trail_courses(open_catalog(any_spark, data_dir), count=1)
    ) == to_multiset([("TR x", 1, "far", 1.0, "a")])
