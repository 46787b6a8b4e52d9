"""Immutable configuration for the business rules shared by all jobs."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path
from typing import Literal


@dataclass(frozen=True)
class SizeOverride:
    """A manual tier and user count override for champion companies that match ``pattern``."""

    pattern: str
    group_size: int
    number_of_user: int


@dataclass(frozen=True)
class Settings:
    """Rules for data cleansing, event counting, company sizing and week numbering.

    Patterns and keywords are case-sensitive, unanchored regular expressions. An empty list of
    patterns matches nothing.

    Attributes:
        excluded_patterns: Username patterns for staff, free-mail and test accounts.
        excluded_users: Usernames that are dropped on an exact match.
        freemail_patterns: The subset of excluded patterns that match real users with a personal
            email address rather than staff or test accounts.
        purged_patterns: Newly excluded username patterns for a purge or rollout. A rollout persists
            the exclusion; after a standalone purge, also add them to excluded_patterns.
        champion_patterns: Username patterns that define the champion cohort.
        page_load_event: Default name for unnamed events.
        missing_value: Placeholder for null property values.
        signin_keyword: Identifies sign-in events by name.
        confirm_keyword: Identifies confirmation events by name.
        window_days: Lookback window of the weekly jobs, from the latest row; None reads all rows.
        tier_bounds: Maximum user count for a company in tier 1, 2, ...; the last tier is unbounded.
        engaged_score: Minimum total quartile score for a user to count as engaged.
        size_overrides: Manual champion size overrides; the last match takes precedence.
        unmatched_sizes: How to size a champion with no override. "raw" stores its active user
            count as group_size and leaves number_of_user unset, as the existing champion tables
            do; "tier" stores the count and its tier.
        first_user_week: Initial week number for a new company in the user history. The tier
            tables always start at 1, so use 1 to keep the two aligned.
        placeholder_match: "exact" excludes only the placeholder username from user counts;
            "contains" follows the legacy rule, which excluded every username containing a 0.
        restate_sizes: Whether the weekly job also overwrites sizes on existing user rows.
        session_gap_minutes: Maximum inactivity gap within a session.
        idle_hours: Maximum time a company can be inactive without triggering an alert.
        state_buckets: Number of buckets for streaming state tables keyed by company or user.
            A batch reads and rewrites only the affected buckets. Fixed after the first write.
    """

    excluded_patterns: tuple[str, ...] = (
        "@vendor.example",
        "@freemail.example",
        "@postbox.example",
        "0f0f7e57c0de4b1d9e2c6a38",
        "tester_vendor",
        "aaa",
    )
    excluded_users: tuple[str, ...] = ("a",)
    freemail_patterns: tuple[str, ...] = ("@freemail.example", "@postbox.example")
    purged_patterns: tuple[str, ...] = ("frontdesk@", ".branch.example")
    champion_patterns: tuple[str, ...] = ("alder", "birch", "cedar", "dogwood")
    page_load_event: str = "Loading_page"
    missing_value: str = "None"
    signin_keyword: str = "Signin"
    confirm_keyword: str = "ยืนยัน"
    window_days: int | None = 6
    tier_bounds: tuple[int, ...] = (2, 6, 12)
    engaged_score: int = 9
    size_overrides: tuple[SizeOverride, ...] = (
        SizeOverride("birch", group_size=2, number_of_user=3),
        SizeOverride("cedar", group_size=3, number_of_user=10),
        SizeOverride("alder", group_size=1, number_of_user=2),
        SizeOverride("zz", group_size=4, number_of_user=22),
    )
    unmatched_sizes: Literal["raw", "tier"] = "raw"
    first_user_week: int = 0
    placeholder_match: Literal["exact", "contains"] = "exact"
    restate_sizes: bool = False
    session_gap_minutes: int = 30
    idle_hours: int = 168
    state_buckets: int = 16

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if name.endswith(("_patterns", "_users")) and isinstance(value, str):
                raise ValueError(f"{name} must be a list of strings, not one string")
        if list(self.tier_bounds) != sorted(set(self.tier_bounds)):
            raise ValueError(f"tier_bounds must ascend, got {self.tier_bounds}")
        if self.window_days is not None and self.window_days < 0:
            raise ValueError("window_days must not be negative")
        if self.unmatched_sizes not in ("raw", "tier"):
            raise ValueError("unmatched_sizes must be 'raw' or 'tier'")
        if self.placeholder_match not in ("exact", "contains"):
            raise ValueError("placeholder_match must be 'exact' or 'contains'")
        if min(self.session_gap_minutes, self.idle_hours, self.state_buckets) <= 0:
            raise ValueError(
                "session_gap_minutes, idle_hours and state_buckets must be positive"
            )

    @property
    def session_gap_seconds(self) -> int:
        return self.session_gap_minutes * 60

    @classmethod
    def from_json(cls, path: str | Path) -> Settings:
        """Load settings from a JSON file, using the defaults for any missing keys."""
        values = json.loads(Path(path).read_text(encoding="utf-8"))
        if "size_overrides" in values:
            values["size_overrides"] = [
                SizeOverride(**rule) for rule in values["size_overrides"]
            ]
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in values.items()}
        )


DEFAULTS = Settings()
