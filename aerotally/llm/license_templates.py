"""Templates for common license notices and full license texts, in SPDX template markup."""

from __future__ import annotations

from aerotally.llm.licenses import Template


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*phrases: str) -> str:
    return f'<<var;name="wording";match="{"|".join(phrases)}">>'


_HOLDER = '<<var;name="holder";match=".+">>'
_BULLET = '<<var;name="bullet";match=".{0,2}">>'
_LICENSE = _one_of("License", "Licence")
_LICENSED_UNDER = (
    f"{_one_of('licensed', 'licenced', 'released', 'distributed', 'published', 'available')} under"
    f" {_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
)

# Minimal literal phrases that identify a license, with no optional or replaceable regions.
BASE_TEMPLATE_NAME = "phrase"
PHRASE_TEMPLATES = (
    Template("mit", BASE_TEMPLATE_NAME, "under the MIT License"),
    Template("apache-2", BASE_TEMPLATE_NAME, "Apache License, Version 2"),
    Template("cc-by-nc", BASE_TEMPLATE_NAME, "CC BY-NC"),
)


def _gnu_notices(
    label: str, full_name: str, short_name: str, version: str
) -> list[Template]:
    version_markup = _one_of(f"version {version}", f"v{version}", version)
    header_markup = (
        f"under the terms of the {full_name} as published by the Free Software Foundation,"
        f" {_optional('either')} version {version}"
    )
    short_markup = _one_of(
        f"{short_name} {version}", f"{short_name} v{version}", f"{short_name}v{version}"
    )
    return [
        Template(
            label,
            "notice",
            f"{_LICENSED_UNDER} {full_name} {_optional(f'({short_name})')}, {version_markup}",
        ),
        Template(
            label,
            "short notice",
            f"{_LICENSED_UNDER} {_optional('GNU')} {short_markup}",
        ),
        Template(label, "file header", header_markup),
    ]


def _creative_commons_notice(label: str, *terms: str) -> Template:
    name_markup = _one_of(label, *(f"Creative Commons {term}" for term in terms))
    version_markup = _one_of("1.0", "2.0", "2.5", "3.0", "4.0", "License", "Licence")
    return Template(
        label, "notice", f"{_LICENSED_UNDER} {name_markup} {version_markup}"
    )


NOTICE_TEMPLATES = (
    Template(
        "mit", "notice", f"{_LICENSED_UNDER} {_one_of('MIT', 'Expat')} {_LICENSE}"
    ),
    Template(
        "apache-2",
        "notice",
        f"{_LICENSED_UNDER} Apache {_optional('Software')} {_optional(_LICENSE)},"
        f" {_one_of('Version 2.0', 'v2.0', '2.0')}",
    ),
    Template(
        "mpl-2", "notice", f"Mozilla Public License, {_one_of('Version', 'v.', '')} 2.0"
    ),
    *_gnu_notices("gpl-2", "GNU General Public License", "GPL", "2"),
    *_gnu_notices("gpl-3", "GNU General Public License", "GPL", "3"),
    *_gnu_notices("lgpl-2.1", "GNU Lesser General Public License", "LGPL", "2.1"),
    *_gnu_notices("lgpl-3", "GNU Lesser General Public License", "LGPL", "3"),
    *_gnu_notices("agpl-3", "GNU Affero General Public License", "AGPL", "3"),
    _creative_commons_notice("cc-by", "Attribution"),
    _creative_commons_notice(
        "cc-by-sa", "Attribution-ShareAlike", "Attribution-Share Alike"
    ),
    _creative_commons_notice(
        "cc-by-nd", "Attribution-NoDerivatives", "Attribution-NoDerivs"
    ),
    _creative_commons_notice("cc-by-nc", "Attribution-NonCommercial"),
    _creative_commons_notice("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons_notice("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    Template(
        "cc0",
        "notice",
        f"CC0 {_optional('1.0')} {_one_of('Universal', 'Public Domain')}",
    ),
    Template(
        "all-rights-reserved", "notice", f"All rights {_optional('are')} reserved"
    ),
)

# SPDX license identifiers used to tag source files, keyed by label.
_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "isc": "ISC",
    "apache-2": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "cc0": "CC0-1.0",
}
SPDX_TAG_TEMPLATES = tuple(
    Template(label, "tag", f"SPDX-License-Identifier: {identifier}")
    for label, identifier in _SPDX_IDENTIFIERS.items()
)

# Full text of the short licenses: grants, conditions and disclaimers.
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the {_optional("above")} copyright notice,
    this list of conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the {_optional("above")} copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = f"""
    {_BULLET} Neither the {_one_of("name", "names")} of {_HOLDER} nor the names of
    {_one_of("its", "their", "the")} contributors may be used to endorse or promote products derived
    from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED {_optional(f"BY {_HOLDER}")} "AS IS" AND ANY
    {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
    EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
# A widely copied variant of this text hyphenates "connection" across a line break.
_MIT_TEXT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")}
    shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY
    CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
    FROM, OUT OF OR IN {_one_of("CONNECTION", "CONNEC-TION")} WITH THE SOFTWARE OR THE USE OR OTHER
    DEALINGS IN THE SOFTWARE."""
_ISC_TEXT = f"""
    Permission to use, copy, modify, {_one_of("and", "and/or")} distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER}
    {_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY
    SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
    LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
    ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
FULL_TEXT_TEMPLATES = (
    Template("mit", "text", _MIT_TEXT),
    Template("isc", "text", _ISC_TEXT),
    Template("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
)

TEMPLATES = (
    *PHRASE_TEMPLATES,
    *NOTICE_TEMPLATES,
    *SPDX_TAG_TEMPLATES,
    *FULL_TEXT_TEMPLATES,
)
