"""Catalog of the licence families that the scanner recognizes, and their usage terms."""

from enum import IntEnum
from typing import NamedTuple


class LicenceTerms(IntEnum):
    """Licence terms, from least to most restrictive. Unknown ranks last because it could require anything."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5


class LicenceFamily(NamedTuple):
    """Licences that share a label, with their SPDX identifier prefixes, names and notice phrases."""

    label: str
    terms: LicenceTerms
    identifiers: tuple[str, ...] = ()
    names: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()


# Phrases whose word positions the scanner reports, mapped to their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# SPDX identifier prefixes of exceptions that allow other work to link to copyleft code.
LINKING_EXCEPTIONS = (
    "autoconf",
    "bison",
    "classpath",
    "font",
    "gcc",
    "linux-syscall",
    "llvm",
    "wxwindows",
)

UNKNOWN = LicenceFamily("unknown", LicenceTerms.UNKNOWN)
RESERVED = LicenceFamily(
    "reserved", LicenceTerms.RESTRICTED, names=("all rights reserved",)
)

# Public names and notice phrases of common licences, lowercased and with punctuation removed.
FAMILIES = (
    LicenceFamily(
        "cc0",
        LicenceTerms.PUBLIC_DOMAIN,
        ("cc0",),
        ("cc0 1 0", "creative commons zero"),
    ),
    LicenceFamily(
        "unlicense",
        LicenceTerms.PUBLIC_DOMAIN,
        ("unlicense",),
        ("the unlicense",),
        ("free and unencumbered software released into the public domain",),
    ),
    LicenceFamily(
        "mit",
        LicenceTerms.PERMISSIVE,
        ("mit",),
        ("mit license", "mit licence"),
        (
            "under the mit license",
            "permission is hereby granted free of charge to any person obtaining",
        ),
    ),
    LicenceFamily(
        "apache",
        LicenceTerms.PERMISSIVE,
        ("apache",),
        ("apache license", "apache licence", "apache org licenses"),
        ("under the apache license",),
    ),
    LicenceFamily(
        "bsd",
        LicenceTerms.PERMISSIVE,
        ("bsd", "0bsd"),
        ("bsd license", "bsd licence"),
        ("redistribution and use in source and binary forms",),
    ),
    LicenceFamily(
        "isc",
        LicenceTerms.PERMISSIVE,
        ("isc",),
        ("isc license",),
        (
            "permission to use copy modify and or distribute this software for any purpose",
        ),
    ),
    LicenceFamily("zlib", LicenceTerms.PERMISSIVE, ("zlib",), ("zlib license",)),
    LicenceFamily(
        "boost", LicenceTerms.PERMISSIVE, ("bsl-1.0",), ("boost software license",)
    ),
    LicenceFamily(
        "cc-by",
        LicenceTerms.PERMISSIVE,
        ("cc-by",),
        ("cc by 3 0", "cc by 4 0", "creative commons attribution"),
    ),
    LicenceFamily(
        "mpl", LicenceTerms.WEAK_COPYLEFT, ("mpl",), ("mozilla public license",)
    ),
    LicenceFamily(
        "epl", LicenceTerms.WEAK_COPYLEFT, ("epl",), ("eclipse public license",)
    ),
    LicenceFamily(
        "lgpl",
        LicenceTerms.WEAK_COPYLEFT,
        ("lgpl",),
        ("lesser general public license", "library general public license", "gnu lgpl"),
    ),
    LicenceFamily(
        "gpl",
        LicenceTerms.COPYLEFT,
        ("gpl",),
        ("general public license", "gnu gpl"),
        (
            "under the gnu general public license",
            "under the terms of the gnu general public license",
        ),
    ),
    LicenceFamily(
        "agpl",
        LicenceTerms.COPYLEFT,
        ("agpl",),
        ("affero general public license", "gnu agpl"),
    ),
    LicenceFamily(
        "gfdl", LicenceTerms.COPYLEFT, ("gfdl",), ("gnu free documentation license",)
    ),
    LicenceFamily(
        "cc-by-sa",
        LicenceTerms.COPYLEFT,
        ("cc-by-sa",),
        ("cc by sa", "creative commons attribution sharealike"),
    ),
    LicenceFamily(
        "cc-by-nc",
        LicenceTerms.RESTRICTED,
        ("cc-by-nc",),
        ("cc by nc", "creative commons attribution noncommercial"),
    ),
    LicenceFamily(
        "cc-by-nd",
        LicenceTerms.RESTRICTED,
        ("cc-by-nd",),
        ("cc by nd", "creative commons attribution noderivatives"),
    ),
    LicenceFamily(
        "proprietary",
        LicenceTerms.RESTRICTED,
        ("licenseref-proprietary",),
        ("proprietary and confidential",),
    ),
    RESERVED,
)

_FAMILY_BY_IDENTIFIER = {
    identifier: family for family in FAMILIES for identifier in family.identifiers
}


def get_licence_family(identifier: str) -> LicenceFamily:
    """Look up the family of an SPDX identifier by case-insensitive longest prefix match."""
    normalized = identifier.lower().rstrip("+") + "-"
    prefixes = [
        prefix
        for prefix in _FAMILY_BY_IDENTIFIER
        if normalized.startswith(prefix + "-")
    ]
    return _FAMILY_BY_IDENTIFIER[max(prefixes, key=len)] if prefixes else UNKNOWN
