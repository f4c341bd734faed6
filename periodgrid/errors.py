"""Exceptions that a scheduler or an operator can act on."""

from __future__ import annotations


class MissingSettingError(ValueError):
    """A job was started without one of its required settings."""


class PublishError(RuntimeError):
    """A result could not be published."""


def require_settings(**settings: object) -> None:
    """Fail fast if a setting is missing or empty. The error never includes setting values."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise MissingSettingError(f"missing setting: {', '.join(missing)}")
