"""Templates for common licenses and their notices. See :mod:`.licenses` for the markup syntax."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text pattern. ``kind`` is what it matches: ``name``, ``notice`` or ``terms``."""

    label: str
    kind: str
    markup: str


NAME_TEMPLATES = (
    LicenseTemplate("mit", "name", "MIT License"),
    LicenseTemplate("apache", "name", "Apache License"),
    LicenseTemplate("gpl", "name", "General Public License"),
)

# GNU licenses as (label, name variant, versions).
_GNU_LICENSES = (
    ("gpl", "", ("2.0", "3.0")),
    ("lgpl", "{Lesser|Library}", ("2.1", "3.0")),
    ("agpl", "Affero", ("3.0",)),
)

# Creative Commons licenses that restrict reuse, as (abbreviation, full name).
_CC_VARIANTS = (
    ("sa", "ShareAlike"),
    ("nd", "{NoDerivatives|NoDerivs}"),
    ("nc", "NonCommercial"),
    ("nc-sa", "NonCommercial-ShareAlike"),
    ("nc-nd", "NonCommercial-{NoDerivatives|NoDerivs}"),
)
_CC_VERSION = "{1.0|2.0|2.5|3.0|4.0|License|Licence}"

NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit", "notice", "{Released|Licensed} under the [terms of the] MIT License"
    ),
    LicenseTemplate(
        "apache-2.0", "notice", "Apache [Software] License, {Version 2.0|v2.0|2.0}"
    ),
    LicenseTemplate(
        "mpl-2.0", "notice", "Mozilla Public License, {Version 2.0|v. 2.0|v2.0|2.0}"
    ),
    LicenseTemplate("all-rights-reserved", "notice", "All rights reserved"),
    LicenseTemplate("cc0-1.0", "notice", "{CC0 1.0|Creative Commons Zero}"),
    LicenseTemplate(
        "cc-by", "notice", f"{{CC BY|Creative Commons Attribution}} {_CC_VERSION}"
    ),
    *(
        LicenseTemplate(f"cc-by-{abbreviation}", "notice", f"{name} {_CC_VERSION}")
        for abbreviation, full_name in _CC_VARIANTS
        for name in (
            f"CC BY-{abbreviation}",
            f"Creative Commons Attribution-{full_name}",
        )
    ),
    *(
        LicenseTemplate(
            f"{label}-{version}",
            "notice",
            f"GNU {variant} General Public License [as published by the Free Software Foundation]"
            f" [either] {{version {version.removesuffix('.0')}|v{version.removesuffix('.0')}}}",
        )
        for label, variant, versions in _GNU_LICENSES
        for version in versions
    ),
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    [{bullet:1}] Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer.
    [{bullet:1}] Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution.
"""
_BSD_ENDORSEMENT = """
    [{bullet:1}] Neither the {name|names} of {holder:12} nor the names of {its|their} contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission.
"""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY {holder:12} "AS IS"'

# Each license's grant and conditions, up to the start of its warranty disclaimer.
TERMS_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "terms",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "{Software|Materials}"), to deal in the
        {Software|Materials} without restriction, including without limitation the rights to use,
        copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        {Software|Materials}, and to permit persons to whom the {Software is|Materials are}
        furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice [(including the next paragraph)] shall be included in all copies or
        substantial portions of the {Software|Materials}.
        THE {SOFTWARE IS|MATERIALS ARE} PROVIDED "AS IS"
        """,
    ),
    LicenseTemplate(
        "isc",
        "terms",
        """
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS"
        """,
    ),
    LicenseTemplate(
        "unlicense",
        "terms",
        """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.
        """,
    ),
    LicenseTemplate("bsd-2-clause", "terms", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-clause", "terms", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES + TERMS_TEMPLATES
