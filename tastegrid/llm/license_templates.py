"""Templates for common license texts and notices, written in the license scanner's markup."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A uniquely named pattern and the label assigned to its matches."""

    name: str
    label: str
    markup: str


# Short phrases that suggest a license family wherever they appear.
KEY_PHRASES = (
    LicenseTemplate("cc-phrase", "cc-by", "CC BY"),
    LicenseTemplate("gpl-phrase", "gpl", "General Public License"),
    LicenseTemplate("reserved-phrase", "reserved", "All rights reserved"),
)

_LICENSE = "(license | licence)"
_LICENSED_UNDER = "(licensed | licenced | released | distributed | available | published) under [the terms of] [the | a | an]"
_BY_FSF = "[as published by the Free Software Foundation] [either]"
_NON_COMMERCIAL = "(NonCommercial | Non Commercial)"

# Standard notices and the operative clauses of the license texts themselves.
NOTICES = (
    LicenseTemplate(
        "apache-notice",
        "apache-2.0",
        f"{_LICENSED_UNDER} Apache [Software] [{_LICENSE}] ([Version] 2.0 | v2.0)",
    ),
    LicenseTemplate("apache-tag", "apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("mit-notice", "mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    LicenseTemplate("mit-tag", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit-text",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of <work:4> "
        "[and associated documentation files] [the <name:3>] to deal in the <name:3> without restriction",
    ),
    LicenseTemplate(
        "isc-text",
        "isc",
        "Permission to use, copy, modify, and [or] distribute this <work:4> for any purpose "
        "with or without fee is hereby granted",
    ),
    LicenseTemplate(
        "bsd-text",
        "bsd",
        "Redistribution and use [of <work:5>] in source and binary forms, with or without modification, "
        "(are | is) permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsd-third-clause",
        "bsd-3-clause",
        "Neither the (name | names) of <holder:12> nor the names of (its | their) contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission",
    ),
    LicenseTemplate(
        "gpl-2-notice",
        "gpl-2.0",
        f"GNU (General Public {_LICENSE} | GPL) {_BY_FSF} (version 2 | v2)",
    ),
    LicenseTemplate(
        "gpl-3-notice",
        "gpl-3.0",
        f"GNU (General Public {_LICENSE} | GPL) {_BY_FSF} (version 3 | v3)",
    ),
    LicenseTemplate(
        "lgpl-notice", "lgpl", f"GNU (Lesser | Library) General Public {_LICENSE}"
    ),
    LicenseTemplate("agpl-notice", "agpl", f"GNU Affero General Public {_LICENSE}"),
    LicenseTemplate(
        "mpl-notice",
        "mpl-2.0",
        f"Mozilla Public {_LICENSE} ([v. | Version] 2.0 | v2.0)",
    ),
    LicenseTemplate("cc-by-notice", "cc-by", "Creative Commons Attribution"),
    LicenseTemplate(
        "cc-nc-notice",
        "cc-by-nc",
        f"(CC BY-NC | Creative Commons Attribution {_NON_COMMERCIAL})",
    ),
    LicenseTemplate(
        "cc-sa-notice",
        "cc-by-sa",
        f"(CC BY [NC] SA | Creative Commons Attribution [{_NON_COMMERCIAL}] (ShareAlike | Share Alike))",
    ),
    LicenseTemplate(
        "cc-nd-notice",
        "cc-by-nd",
        f"(CC BY [NC] ND | Creative Commons Attribution [{_NON_COMMERCIAL}] (NoDerivatives | NoDerivs))",
    ),
    LicenseTemplate(
        "cc0-notice", "cc0", f"({_LICENSED_UNDER} CC0 | CC0 1.0 [Universal])"
    ),
    LicenseTemplate(
        "unlicense-text",
        "unlicense",
        "This is free and unencumbered <work:3> released into the public domain",
    ),
)

TEMPLATES = KEY_PHRASES + NOTICES
