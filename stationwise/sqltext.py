"""Filling parameters into the reference SQL texts kept beside each job.

Placeholders are ``$name`` for the parameters passed; any other ``$`` (JSON
paths such as ``$.features``) is left alone.
"""

from __future__ import annotations

import re


def render(sql: str, **params) -> str:
    """Replace ``$name`` by ``str(value)`` for every given parameter."""
    if not params:
        return sql
    names = "|".join(sorted((re.escape(n) for n in params), key=len, reverse=True))
    return re.sub(r"\$(" + names + r")\b", lambda m: str(params[m.group(1)]), sql)
