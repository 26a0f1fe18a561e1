"""Generate a small random catalog with frequent data quality issues.

All values are synthetic, and some are deliberately malformed. IDs are drawn from small pools, which produces
duplicate keys with conflicting values, channels of several types at once and cyclic master references.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

MISSING_VALUES = [None, "", " ", "NULL", "null "]

COURSE_NAMES = [
    "Faturas",
    "faturas ",
    " FATURAS",
    "Fatura",
    "Ação",
    "Ação",
    "Curso Teste",
    "Contestei",
]
COURSE_NAMES += [
    "TRato",
    " TR Base",
    "TR\tBase",
    "Vendas 🎧",
    "Vendas 🚚",
    "Vendas ",
    "d'água",
    "Ａ",
    "🎧",
]
TRAIL_NAMES = ["TR Base", "tr base", "T'R Livre", "TR "]
LESSON_NAMES = [
    "Aula",
    "aula ",
    "Vídeo: d'água",
    'Leitura "extra"',
    "Treinometro",
    "Treinômetro",
]
EXAM_NAMES = ["Avaliação", "PRÉ-AVALIAÇÃO", "Ava'liação", 'Ava"liação']
SURVEY_NAMES = [
    "Treinômetro",
    "TREINÔMETRO final",
    " Treinômetro",
    "Guia do Treinômetro",
]
DESCRIPTIONS = [
    "a|b|c|d",
    "a|b|c |",
    "a|b |",
    " | | | ",
    "<P>a&NBSP;|&gt; b</p>|<span>c</SPAN>|d<br/>&amp;\n",
    "a|b",
]
DESCRIPTIONS += ["<p&gt;x<div&gt;|||", "<<p>p>|&#39;|<h1 class=x>| d\t"]
DURATIONS = ["01:30", "00:45 ", "99:59", "00:00", "1:30", " 1:30", "+1:99", "$.:,,"]
DURATIONS += ["  :30", "01:30\n", "０１:30", "01:3 "]
DATES = [
    "2024-02-14T08:00:00",
    "2024-02-15",
    "2023-07-01 00:00",
    "2022-12-31x",
    "2025-01-01",
    "1753-01-01",
]
DATES += [
    "1752-12-31",
    "0001-01-01T00:00:00",
    "2023-02-29",
    "2024-1-5 08:00",
    " 2024-01-05",
    "2024",
    "05/01/2024",
]
NUMBERS = [
    "7",
    "007",
    " +8 ",
    "-9",
    "2147483647",
    "2147483648",
    "1.0",
    "1e3",
    "\t7",
    "7\n",
    "٣",
    "+",
]
FLAGS = ["true", "TRUE ", "false", "false", "False ", " false", "0"]
CATEGORIES = [
    "CRIAR: A;Criar: B",
    "a; b;;NULL",
    "'C';c",
    ";A",
    "CRIAR: CRIAR: D",
    "CRI'AR: E",
]
REQUIRED_AUDIENCES = (
    "ALIADO__ATENDIMENTO;ALIADO__GP;PROPRIO__GR_CAPACITAÇÃO;PROPRIO__ATENDIMENTO"
)
AUDIENCES = [
    REQUIRED_AUDIENCES,
    REQUIRED_AUDIENCES.lower(),
    f"'{REQUIRED_AUDIENCES}'",
    f"{REQUIRED_AUDIENCES};",
    f"ALIADO__GP; {REQUIRED_AUDIENCES}",
    "ALIADO__GP,X",
]
AUDIENCES += [
    "PROPRIO🎧\nATENDIMENTO",
    "PROPRIO_ATENDIMENTO",
    "PROPRIO__ATENDIMENTO ",
    "PROPRIO__ATENDIMENTO\n",
]
CHANGE_TYPES = ["add", "add", "ADD", "remove", "Remove", "add ", "move"]

PEOPLE = ["10", "010", "20", "30", "bia", "rui"]
LESSONS = [f"m{number}" for number in range(14)]
EXAMS = ["q0", "q1", "q2", "q3"]
SURVEYS = ["s0", "s1"]
WORKSPACES = [
    ("wsA", "Estante A", True),
    ("wsB", "Estante B", False),
    ("wsC", "Estante C", True),
]


def generate_messy_catalog(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, deterministically for a given ``seed``."""
    rng = Random(seed)
    channel_ids = [f"c{number}" for number in range(60)] + ["", "NULL", "🎧", "Ａ"]
    external_ids = [f"E{number}" for number in range(50)]
    content_ids = LESSONS + EXAMS + SURVEYS + [f"x{number}" for number in range(24)]

    def pick(values: list, missing_rate: float = 0.12):
        return rng.choice(MISSING_VALUES if rng.random() < missing_rate else values)

    def maybe_quote(text: str | None, quote: str = "'") -> str | None:
        return quote + text + quote if text is not None and rng.random() < 0.6 else text

    def pick_item_name(item: str | None) -> str | None:
        default_names = (
            EXAM_NAMES
            if item in EXAMS
            else SURVEY_NAMES if item in SURVEYS else LESSON_NAMES
        )
        return pick(
            (
                default_names
                if rng.random() < 0.93
                else LESSON_NAMES + EXAM_NAMES + SURVEY_NAMES
            ),
            0.05,
        )

    def make_channel_fields() -> tuple:
        kind = rng.choices(["course", "trail", "class"], [5, 2, 2])[0]
        name = pick(TRAIL_NAMES if kind == "trail" else COURSE_NAMES, 0.08)
        master = (
            maybe_quote(pick([*external_ids, "E99"]))
            if kind == "class"
            else pick(["NULL"], 0.1)
        )
        return (
            maybe_quote(pick(external_ids)),
            maybe_quote(name),
            pick(["course", "session"]),
            pick(CATEGORIES),
            master,
        )

    def make_item_version(item: str | None) -> tuple:
        origin = pick(rng.choice([["wsA", "wsB", "wsC"]] * 2 + [channel_ids]), 0.05)
        return (
            item,
            maybe_quote(pick_item_name(item), '"'),
            origin,
            pick(FLAGS),
            pick(PEOPLE, 0.25),
            pick(DATES),
        )

    def make_change() -> tuple:
        return (
            pick(CHANGE_TYPES),
            pick(channel_ids[:14]),
            pick(content_ids[10:22]),
            "Aula",
            pick(PEOPLE),
        )

    def make_log_timestamps(index: int) -> tuple[datetime, datetime]:
        offset = timedelta(days=rng.randrange(3), minutes=15 * rng.randrange(9))
        changed_at = (
            datetime(2024, 3, 1, 23)
            + offset
            + timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        )
        return changed_at, datetime(2024, 3, 5) + timedelta(hours=index)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 6)

    modules = [rng.sample(LESSONS, size) + [rng.choice(EXAMS)] for size in (1, 2, 4, 7)]
    assignments = []
    for channel_id in [*channel_ids, None]:
        default_fields = make_channel_fields()
        is_trail = (default_fields[1] or "").replace("'", "").lower().startswith("tr ")
        items = [
            item
            for module in rng.sample(modules, 2 if is_trail else rng.random() < 0.8)
            for item in module
        ]
        items += [
            pick(content_ids + 6 * SURVEYS, 0.15) for _ in range(rng.randint(0, 3))
        ]
        for item in items:
            assignments.append(
                (
                    channel_id,
                    *(default_fields if rng.random() < 0.9 else make_channel_fields()),
                    item,
                    maybe_quote(pick_item_name(item)),
                )
            )

    creators = ["10", "10", "20", "20", "", "  ", "30", "010"]
    value_pools = [
        NUMBERS,
        COURSE_NAMES + TRAIL_NAMES,
        DESCRIPTIONS,
        DURATIONS,
        creators,
        DATES,
        FLAGS,
        FLAGS,
        ["a.png"],
    ]
    exported_ids = [*channel_ids[2:], None, *rng.choices(channel_ids, k=20)]
    channel_rows = [
        (channel_id, *map(pick, value_pools)) for channel_id in exported_ids
    ]
    for row in rng.choices(channel_rows, k=30):
        column = rng.randrange(len(value_pools))
        channel_rows.append(
            (*row[: column + 1], pick(value_pools[column], 0.4), *row[column + 2 :])
        )

    for channel_id, name in ("c60", "Cobrança"), ("c61", "COBRANCA "):
        assignments.append(
            (channel_id, channel_id, name, "course", None, "NULL", "x0", "Aula")
        )
        channel_rows.append(
            (channel_id, None, name, None, None, "10", None, None, None, None)
        )

    learners = [f"u{number}" for number in range(7)]
    return {
        "assignments": add_duplicates(assignments),
        "channels": add_duplicates(channel_rows),
        "content_items": add_duplicates(
            [
                make_item_version(item)
                for item in content_ids[1:]
                + MISSING_VALUES
                + rng.choices(content_ids, k=30)
            ]
        ),
        "visibility": add_duplicates(
            [(pick(channel_ids), pick(AUDIENCES)) for _ in range(80)]
        ),
        "users": add_duplicates(
            [
                (
                    pick(PEOPLE),
                    pick(PEOPLE),
                    pick(["Ana", "Zé"]),
                    pick(["Lima", "Reis"]),
                )
                for _ in range(9)
            ]
        ),
        "certificates": add_duplicates(
            [
                (pick(channel_ids[8:] + ["gone"]), pick(learners), pick(DATES))
                for _ in range(260)
            ]
        ),
        "assignment_changes": add_duplicates(
            [
                (index, *make_change(), *make_log_timestamps(index))
                for index in range(200)
            ]
        ),
        "content_updates": add_duplicates(
            [
                (
                    index,
                    *make_item_version(pick([*content_ids[8:18], "new"])),
                    *make_log_timestamps(index),
                )
                for index in range(90)
            ]
        ),
        "team_members": [("10",), ("20",)],
        "workspaces": [*WORKSPACES, ("wsD", "Estante vazia", True)],
        "survey_templates": [("s0", "Treinômetro modelo")],
    }
