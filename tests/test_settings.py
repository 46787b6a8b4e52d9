import json

import pytest

from clickledger import DEFAULTS, Settings, SizeOverride


def test_from_json_overrides_only_specified_settings(tmp_path):
    path = tmp_path / "settings.json"
    rule = {"pattern": "oak", "group_size": 2, "number_of_user": 5}
    path.write_text(
        json.dumps({"champion_patterns": ["oak"], "size_overrides": [rule]})
    )
    settings = Settings.from_json(path)
    assert settings.champion_patterns == ("oak",)
    assert settings.size_overrides == (SizeOverride("oak", 2, 5),)
    assert settings.excluded_patterns == DEFAULTS.excluded_patterns


@pytest.mark.parametrize(
    "values",
    [
        {"tier_bounds": (6, 2)},
        {"window_days": -1},
        {"excluded_patterns": "aaa"},
        {"unmatched_sizes": "guess"},
        {"placeholder_match": "prefix"},
        {"session_gap_minutes": 0},
    ],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Settings(**values)
