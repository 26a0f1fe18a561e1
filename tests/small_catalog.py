"""A test catalog small enough to compute the expected reports by hand. All rows and names are synthetic."""

from __future__ import annotations

from datetime import date

from courselens import Settings, SurveyTemplate, Workspace

SETTINGS = Settings(
    team_ids=("10",),
    workspaces=(
        Workspace("wsA", "Estante A"),
        Workspace("wsB", "Estante B", holds_assessments=False),
    ),
    survey_templates=(SurveyTemplate("s0", "Modelo"),),
    audit_date=date(2024, 3, 1),
    team_audience_suffix="OWN__SERVICE",
    required_segments=(
        "OWN__SERVICE",
        "OWN__TRAINING",
        "PARTNER__PM",
        "PARTNER__SERVICE",
    ),
)

# c1 to c4 are the team's courses, and t1 and t2 are its trails. The audience of c5 does not end with
# the team's segment, and c6 is a class of c1.
TABLES = {
    "channels": [
        (
            "c1",
            "1",
            "Faturas",
            "a|b|c|d",
            "01:30",
            "10",
            "2024-01-10T08:00:00",
            "true",
            "true",
            "x.png",
        ),
        ("c2", "2", "faturas ", "a|b|c |", "1:30", "", "NULL", "true", "true", "NULL"),
        (
            "c3",
            "3",
            "Curso Teste",
            None,
            "+1:99",
            "10",
            "2024-02-14T08:00:00",
            "true",
            "true",
            None,
        ),
        (
            "c4",
            "4",
            "Outro teste",
            "",
            None,
            "10",
            "2024-02-15T08:00:00",
            "true",
            "true",
            "",
        ),
        (
            "c5",
            "5",
            "Fora",
            "a|b|c|d",
            "01:00",
            "",
            "2024-01-01T08:00:00",
            "true",
            "true",
            "x.png",
        ),
        (
            "c6",
            "6",
            "Turma",
            "a|b|c|d",
            "01:00",
            "10",
            "2024-01-01T08:00:00",
            "true",
            "true",
            "x.png",
        ),
        (
            "t1",
            "7",
            "TR Base",
            "<p>a&nbsp;&gt; b</p><br>",
            "02:00",
            "10",
            "2024-02-01T08:00",
            "true",
            "true",
            "x.png",
        ),
        (
            "t2",
            "8",
            "TR Livre",
            "<p&gt;x<div&gt;",
            "",
            "",
            "2024-02-30T08:00:00",
            "true",
            "true",
            "x.png",
        ),
    ],
    "assignments": [
        ("c1", "E1", "Faturas", "course", None, "NULL", "m1", "Aula"),
        ("c1", "E1", "Faturas", "course", None, "NULL", "q1", "Avaliação"),
        ("c1", "E1", "Faturas", "course", None, "NULL", "s1", "'Treinômetro'"),
        ("c2", "E2", "faturas ", "course", None, "NULL", "m1", "Aula"),
        ("c2", "E2", "faturas ", "course", None, "NULL", "q1", "Avaliação"),
        ("c2", "E2", "faturas ", "course", None, "NULL", "s0", "Treinômetro"),
        ("c3", "E3", "Curso Teste", "course", None, "NULL", "x1", "Solto"),
        ("c4", "E4", "Outro teste", "course", None, "NULL", "", "Vazio"),
        ("c5", "E5", "Fora", "course", None, "NULL", "m1", "Aula"),
        ("c6", "E6", "Turma", "course", None, "E1", "m1", "Aula"),
        (
            "t1",
            "'E7'",
            "'TR Base'",
            "course",
            "CRIAR: A;CRIAR: B",
            "NULL",
            "m1",
            "Aula",
        ),
        ("t1", "'E7'", "'TR Base'", "course", "Z", "NULL", "x1", "Solto"),
        ("t2", "E8", "TR Livre", "course", None, "NULL", "x1", "Solto"),
    ],
    "content_items": [
        ("m1", "Aula", "wsA", "true", "10", "2024-01-01T08:00:00"),
        ("q1", '"Avaliação"', "wsA", "false", "bia", "2024-01-02T08:00:00"),
        ("", "Vazio", "wsB", "false", "", "NULL"),
        ("x1", "Solto", "t1", "true", "10", "2024-01-05T08:00:00"),
        ("x2", "Novo", "t1", "true", "20", "2024-02-20T08:00:00"),
    ],
    "visibility": [
        ("c1", "OWN__TRAINING;PARTNER__PM;PARTNER__SERVICE;OWN__SERVICE"),
        ("c2", "OWN__SERVICE"),
        ("c2", "OWNxySERVICE"),
        ("c5", "OWN__SERVICE;PARTNER__PM"),
    ],
    "users": [
        ("10", "10", "Ana", "Lima"),
        ("20", "20", "Rui", None),
        ("30", "bia", "Bia", "Reis"),
    ],
    "certificates": [
        ("c1", "20", "2024-01-20"),
        ("c1", "20", "2024-01-20"),
        ("c6", "30", "2024-02-02"),
    ],
}
