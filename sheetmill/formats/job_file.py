"""Parse table definitions from a JSON or INI job file."""

import ast
import json
from configparser import ConfigParser

TEXT_SETTINGS = ("index_col", "store")
# List-valued settings and their allowed element types.
LIST_SETTINGS = {
    "urls": (str,),
    "structure": (str,),
    "sheet": (str, int),
    "skip_row": (int,),
    "last_row": (int,),
}


def read_definitions(file_name: str, content: str) -> dict[str, dict]:
    """Return the settings keyed by table name. Raises if the file is malformed or a setting has the wrong type."""
    tables = json.loads(content) if file_name.endswith(".json") else _read_ini(content)
    if not isinstance(tables, dict) or not all(
        isinstance(settings, dict) for settings in tables.values()
    ):
        raise ValueError("expected settings for each table name")
    return {
        _validate_setting_value("table name", name, (str,)): _validate_settings(
            settings
        )
        for name, settings in tables.items()
    }


def _read_ini(content: str) -> dict[str, dict]:
    """Parse an INI job file, with `[DEFAULT]` fallbacks and `%(name)s` interpolation (`%%` is a literal percent)."""
    config = ConfigParser()
    config.read_string(content)
    tables = {name: dict(config[name]) for name in config.sections()}
    for settings in tables.values():
        for key in settings.keys() - TEXT_SETTINGS:
            settings[key] = ast.literal_eval(settings[key])
    return tables


def _validate_settings(settings: dict) -> dict:
    validated = {
        key: _validate_setting_value(key, settings.get(key), (str,))
        for key in TEXT_SETTINGS
    }
    for key, allowed_types in LIST_SETTINGS.items():
        entries = settings.get(key)
        if not isinstance(entries, list | None):
            raise ValueError(f"{key} must be a list")
        validated[key] = entries and [
            _validate_setting_value(key, entry, allowed_types) for entry in entries
        ]
    return validated


def _validate_setting_value(
    key: str, value: object, allowed_types: tuple[type, ...]
) -> str | int | None:
    if value is None:
        return None
    if type(value) not in allowed_types or (
        str not in allowed_types and not -(2**31) <= value < 2**31
    ):
        raise ValueError(f"{key} cannot hold {value!r}")
    # The UTF-8 round trip rejects lone surrogates, which JSON escapes can produce.
    return str(value).encode().decode() if str in allowed_types else value
