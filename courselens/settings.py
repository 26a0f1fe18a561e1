"""Curation team configuration: team members, library workspaces and naming conventions."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields
from datetime import date
from typing import NamedTuple


class Workspace(NamedTuple):
    """A channel that is an approved content source."""

    channel_id: str
    workspace_name: str
    holds_assessments: bool = True


class SurveyTemplate(NamedTuple):
    """A closing survey that courses must clone rather than use directly."""

    content_id: str
    template_name: str


@dataclass(frozen=True)
class Settings:
    """Configuration for all reports and rules.

    A list left as ``None`` is read from the corresponding table stored with the exports: ``team_members``,
    ``workspaces`` or ``survey_templates``.
    """

    team_ids: tuple[str, ...] | None = None
    workspaces: tuple[Workspace, ...] | None = None
    survey_templates: tuple[SurveyTemplate, ...] | None = None
    audit_date: date = field(default_factory=date.today)

    # The database in which the exports are stored and the reports published.
    database: str | None = None

    # Platform naming conventions, all matched case-insensitively.
    trail_prefix: str = "TR "
    assessment_marker: str = "Avalia"
    survey_marker: str = "Treinômetro"
    test_marker: str = "teste"
    category_noise: str = "CRIAR: "

    # Collation for comparing course names. The default ignores only case. UNICODE_CI also ignores differences
    # in Unicode composition, and UNICODE_CI_AI ignores accents as well.
    name_collation: str | None = None

    # A course with no creator belongs to the team if its raw audience list has this suffix; `_` matches any character.
    team_audience_suffix: str = "PROPRIO__ATENDIMENTO"

    # The audience segments that each of the team's courses must be visible to.
    required_segments: tuple[str, ...] = (
        "PROPRIO__ATENDIMENTO",
        "PROPRIO__GR_CAPACITAÇÃO",
        "ALIADO__GP",
        "ALIADO__ATENDIMENTO",
    )

    description_pipes: int = 3
    stale_after_days: int = 15

    # Models are trained on courses created before this date and evaluated on the rest.
    holdout_from: date = date(2023, 7, 1)
    # Must be a language for which Spark provides stop words.
    language: str = "portuguese"

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse a JSON object whose keys are field names; omitted fields keep their defaults."""
        values = json.loads(text)
        unknown_keys = sorted(set(values) - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        parsers = {
            "team_ids": lambda ids: tuple(map(str, ids)),
            "workspaces": lambda entries: tuple(
                Workspace(**entry) for entry in entries
            ),
            "survey_templates": lambda entries: tuple(
                SurveyTemplate(**entry) for entry in entries
            ),
            "audit_date": date.fromisoformat,
            "holdout_from": date.fromisoformat,
            "required_segments": tuple,
        }
        parsed = {
            name: parse(values[name])
            for name, parse in parsers.items()
            if name in values
        }
        return cls(**(values | parsed))
