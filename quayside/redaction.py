"""Credential redaction for logs, run records and saved state."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

_SECRET_NAME_PATTERN = "password|pwd|secret|token"
_URL_CREDENTIAL_PATTERN = re.compile(
    rf"""[;&]?\b\w*(?:user|username|{_SECRET_NAME_PATTERN})=(?:\{{[^}}]*\}}|[^;&\s]*)  # as a property
         | (?<=//)[^/@;\s]+@                                                # before the host
         | (?<=thin:)[^@\s]+(?=@)                                           # in Oracle's form""",
    re.IGNORECASE | re.VERBOSE,
)


def extract_secrets(options: Mapping[str, str]) -> list[str]:
    """Return the non-empty values of connection options whose names indicate a secret."""
    return [
        value
        for name, value in options.items()
        if value and re.search(_SECRET_NAME_PATTERN, name, re.IGNORECASE)
    ]


def redact_credentials(text: str, secrets: Iterable[str] = ()) -> str:
    """Mask the given secrets in `text` and strip the user and password from any JDBC URL."""
    for secret in secrets:
        text = text.replace(secret, "***")
    return _URL_CREDENTIAL_PATTERN.sub("", text)


def describe_error(error: Exception, secrets: Iterable[str] = ()) -> str:
    """Return the error's type and message with credentials and JVM stack frames removed."""
    lines = f"{type(error).__name__}: {error}".splitlines()
    return redact_credentials(
        "\n".join(line for line in lines if line and not line.startswith("\t")), secrets
    )
