"""Detection rules for licenses and rights notices, in priority order.

Each pattern is a regular expression over lowercase words separated by single spaces, so
"Apache-2.0" is normalized to ``apache 2 0``. Patterns must match whole words, and every match must
contain one of the rule's keywords as a word. Labels follow SPDX identifiers where available.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A license detection rule. Unlabeled rules only suppress detections within their matches."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def _build_rule_tier(
    confidence: float, *rules: tuple[str | None, str, str]
) -> tuple[Rule, ...]:
    return tuple(
        Rule(label, tuple(keywords.split()), pattern, confidence)
        for label, keywords, pattern in rules
    )


_LICENSE = "licen[sc]e"
_LICENSE_KEYWORDS = "license licence"
_VERSION_PREFIX = " (?:version |v ?)?"
_OR_LATER = " or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_FSF = "(?: as published by the free software foundation)?(?: either)?"
_VERSION_SUFFIX = f"(?: 0)?(?: of the {_LICENSE})?"
_GPL = f"(?:gnu )?general public {_LICENSE}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}"
_GFDL = f"(?:gnu )?free documentation {_LICENSE}"
_SPDX_PREFIX = "spdx license identifier"
_CC = "creative commons attribution"
_CC_URL = "creativecommons org licenses"
_NC = " non ?commercial"
_SA = " share ?alike"
_ND = " no ?deriv(?:ative works|atives|s)"
_OSI = "opensource org licenses?"
_GAP = "(?: [^ ]+){0,90}? "
_BSD = "redistribution and use in source and binary forms"
_PERMISSION_GRANT = "permission is hereby granted free of charge to any person"
_COMPLIANCE_CLAUSE = "you may not use this file except in compliance"
_GPL_PREAMBLE = "is intended to guarantee your freedom to share and change"
_COMMON_LICENSES = f"(?:(?:gnu )?[al]?gpl|{_GPL}|(?:mit|apache|bsd) {_LICENSE})"

SUPPRESSION_RULES = _build_rule_tier(
    0.0,
    (
        None,
        "gpl lgpl agpl license licence",
        f"not (?:{_LICENSE}d|released) under (?:the )?{_COMMON_LICENSES}",
    ),
    (
        None,
        "gpl lgpl agpl license licence",
        f"not (?:covered by|subject to) (?:the )?{_COMMON_LICENSES}",
    ),
    (
        None,
        "compatible incompatible",
        f"(?:in)?compatible with (?:the )?{_COMMON_LICENSES}",
    ),
    (None, "compatible incompatible", "[al]?gpl (?:in)?compatible"),
    (None, "unlike", f"unlike (?:the )?{_COMMON_LICENSES}"),
    (None, "domain", "not in the public domain"),
    (None, "secondary", f"secondary {_LICENSE} means either{_GAP}later versions of"),
    # In the LGPL text, a section ending in "GNU GPL" is followed by section 2.
    (None, "conveying", "(?:gnu )?gpl 2 conveying modified versions"),
)

SPDX_RULES = _build_rule_tier(
    1.0,
    ("mit-0", "spdx", f"{_SPDX_PREFIX} mit 0"),
    ("mit", "spdx", f"{_SPDX_PREFIX} mit"),
    ("apache-2.0", "spdx", f"{_SPDX_PREFIX} apache 2 0"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX_PREFIX} gpl 3 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX_PREFIX} gpl 3 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX_PREFIX} gpl 2 0 or later"),
    ("gpl-2.0", "spdx", f"{_SPDX_PREFIX} gpl 2 0(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{_SPDX_PREFIX} lgpl 3 0 or later"),
    ("lgpl-3.0", "spdx", f"{_SPDX_PREFIX} lgpl 3 0(?: only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX_PREFIX} lgpl 2 1 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX_PREFIX} lgpl 2 1(?: only)?"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX_PREFIX} agpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{_SPDX_PREFIX} agpl 3 0(?: only)?"),
    ("bsd-3-clause", "spdx", f"{_SPDX_PREFIX} bsd 3 clause"),
    ("bsd-2-clause", "spdx", f"{_SPDX_PREFIX} bsd 2 clause"),
    ("0bsd", "spdx", f"{_SPDX_PREFIX} 0bsd"),
    ("isc", "spdx", f"{_SPDX_PREFIX} isc"),
    ("mpl-2.0", "spdx", f"{_SPDX_PREFIX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX_PREFIX} epl 2 0"),
    ("bsl-1.0", "spdx", f"{_SPDX_PREFIX} bsl 1 0"),
    ("zlib", "spdx", f"{_SPDX_PREFIX} zlib"),
    ("cc0-1.0", "spdx", f"{_SPDX_PREFIX} cc0 1 0"),
    ("unlicense", "spdx", f"{_SPDX_PREFIX} unlicense"),
    ("postgresql", "spdx", f"{_SPDX_PREFIX} postgresql"),
    ("ncsa", "spdx", f"{_SPDX_PREFIX} ncsa"),
    ("custom", "spdx", f"{_SPDX_PREFIX} licenseref [^ ]+"),
)

LICENSE_TEXT_RULES = _build_rule_tier(
    0.95,
    (
        "bsl-1.0",
        "hereby",
        f"{_PERMISSION_GRANT} or organi[sz]ation obtaining a copy of the software",
    ),
    ("ofl-1.1", "hereby", f"{_PERMISSION_GRANT} obtaining a copy of the font software"),
    (
        "unicode",
        "hereby",
        f"{_PERMISSION_GRANT} obtaining a copy of (?:the unicode )?data files",
    ),
    (
        "ncsa",
        "hereby",
        f"{_PERMISSION_GRANT}{_GAP}to deal with the software without restriction",
    ),
    ("mit", "hereby", f"{_PERMISSION_GRANT} obtaining a copy of this software"),
    ("mit", "substantial", "shall be included in all copies or substantial portions"),
    (
        "bsd-4-clause",
        "redistribution",
        f"{_BSD}{_GAP}all advertising materials{_GAP}to endorse",
    ),
    (
        "bsd-3-clause",
        "redistribution",
        f"{_BSD}{_GAP}(?:neither )?the names? of{_GAP}to endorse",
    ),
    (
        "bsd-2-clause",
        "redistribution",
        f"{_BSD}{_GAP}redistributions in binary form must",
    ),
    ("bsd", "redistribution", f"{_BSD} with or without modification"),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "apache-2.0",
        "compliance",
        f"apache {_LICENSE}{_VERSION_PREFIX}2 0 the {_LICENSE} {_COMPLIANCE_CLAUSE}",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("gpl-3.0", "copyleft", f"{_GPL} is a free copyleft {_LICENSE} for software"),
    ("agpl-3.0", "affero", f"{_AGPL} is a free copyleft {_LICENSE} for software"),
    ("gpl-3.0", "guarantee", f"by contrast the {_GPL} {_GPL_PREAMBLE} all versions"),
    ("gpl-2.0", "guarantee", f"by contrast the {_GPL} {_GPL_PREAMBLE} free software"),
    ("lgpl-3.0", "incorporates", f"this version of the {_LGPL} incorporates the terms"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "eclipse",
        f"program is provided under the terms of this eclipse public {_LICENSE}",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "wtfpl",
        _LICENSE_KEYWORDS,
        f"do what the [^ ]+(?: [^ ]+)? you want to public {_LICENSE}",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php", "this product includes php software freely available from"),
    ("psf-2.0", "psf", "agreement is between the python software foundation psf"),
    (
        "artistic",
        "artistic",
        "some (?:semblance of )?artistic control over the development",
    ),
    (
        "fsfap",
        "royalty",
        "permitted in any medium without royalty provided the copyright notice",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "commons-clause",
        "sell",
        f"the {_LICENSE} does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "the software to third parties as a hosted or managed service",
    ),
    ("classpath-exception", "classpath", "subject to the classpath exception"),
    (
        "cc-by",
        "unrestricted",
        "unrestricted use distribution and reproduction in any medium",
    ),
)

URL_RULES = _build_rule_tier(
    0.9,
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gfdl-1.3", "gnu", "gnu org licenses fdl 1 3"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", f"{_OSI} mit(?: license)?"),
    ("bsd-3-clause", "opensource", f"{_OSI} bsd 3 clause"),
    ("bsd-2-clause", "opensource", f"{_OSI} bsd (?:2 clause|license)"),
    ("isc", "opensource", f"{_OSI} isc"),
    ("zlib", "opensource", f"{_OSI} zlib"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("cc-by-nc-nd-4.0", "creativecommons", f"{_CC_URL} by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "creativecommons", f"{_CC_URL} by nc sa 4 0"),
    ("cc-by-nc-4.0", "creativecommons", f"{_CC_URL} by nc 4 0"),
    ("cc-by-nd-4.0", "creativecommons", f"{_CC_URL} by nd 4 0"),
    ("cc-by-sa-4.0", "creativecommons", f"{_CC_URL} by sa 4 0"),
    ("cc-by-4.0", "creativecommons", f"{_CC_URL} by 4 0"),
    ("cc-by-sa-3.0", "creativecommons", f"{_CC_URL} by sa 3 0"),
    ("cc-by-3.0", "creativecommons", f"{_CC_URL} by 3 0"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
)

VERSION_RULES = _build_rule_tier(
    0.85,
    (
        "apache-2.0",
        "apache",
        f"apache(?: software)?(?: {_LICENSE})?{_VERSION_PREFIX}2 0|apache {_LICENSE}{_VERSION_PREFIX}2",
    ),
    ("apache-1.1", "apache", f"apache(?: software)? {_LICENSE}{_VERSION_PREFIX}1 1"),
    ("apache-1.0", "apache", f"apache(?: software)? {_LICENSE}{_VERSION_PREFIX}1 0"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{_AGPL}{_FSF}{_VERSION_PREFIX}3{_VERSION_SUFFIX}{_OR_LATER}",
    ),
    ("agpl-3.0", "affero", f"{_AGPL}{_FSF}{_VERSION_PREFIX}3"),
    (
        "agpl-3.0-or-later",
        "agpl agplv3",
        f"agpl(?:v|{_VERSION_PREFIX})3(?: 0)?{_OR_LATER}",
    ),
    ("agpl-3.0", "agpl agplv3", f"agpl(?:v|{_VERSION_PREFIX})3"),
    (
        "lgpl-3.0-or-later",
        _LICENSE_KEYWORDS,
        f"{_LGPL}{_FSF}{_VERSION_PREFIX}3{_VERSION_SUFFIX}{_OR_LATER}",
    ),
    ("lgpl-3.0", _LICENSE_KEYWORDS, f"{_LGPL}{_FSF}{_VERSION_PREFIX}3"),
    (
        "lgpl-2.1-or-later",
        _LICENSE_KEYWORDS,
        f"{_LGPL}{_FSF}{_VERSION_PREFIX}2 1{_VERSION_SUFFIX}{_OR_LATER}",
    ),
    ("lgpl-2.1", _LICENSE_KEYWORDS, f"{_LGPL}{_FSF}{_VERSION_PREFIX}2 1"),
    (
        "lgpl-2.0-or-later",
        _LICENSE_KEYWORDS,
        f"{_LGPL}{_FSF}{_VERSION_PREFIX}2{_VERSION_SUFFIX}{_OR_LATER}",
    ),
    ("lgpl-2.0", _LICENSE_KEYWORDS, f"{_LGPL}{_FSF}{_VERSION_PREFIX}2"),
    (
        "lgpl-3.0-or-later",
        "lgpl lgplv3",
        f"lgpl(?:v|{_VERSION_PREFIX})3(?: 0)?{_OR_LATER}",
    ),
    ("lgpl-3.0", "lgpl lgplv3", f"lgpl(?:v|{_VERSION_PREFIX})3"),
    ("lgpl-2.1-or-later", "lgpl lgplv2", f"lgpl(?:v|{_VERSION_PREFIX})2 1{_OR_LATER}"),
    ("lgpl-2.1", "lgpl lgplv2", f"lgpl(?:v|{_VERSION_PREFIX})2 1"),
    ("lgpl-2.0", "lgpl lgplv2", f"lgpl(?:v|{_VERSION_PREFIX})2"),
    (
        "gpl-3.0-or-later",
        _LICENSE_KEYWORDS,
        f"{_GPL}{_FSF}{_VERSION_PREFIX}3{_VERSION_SUFFIX}{_OR_LATER}",
    ),
    (
        "gpl-3.0",
        _LICENSE_KEYWORDS,
        f"{_GPL}{_FSF}{_VERSION_PREFIX}3|version 3 of the {_GPL}",
    ),
    (
        "gpl-2.0-or-later",
        _LICENSE_KEYWORDS,
        f"{_GPL}{_FSF}{_VERSION_PREFIX}2{_VERSION_SUFFIX}{_OR_LATER}",
    ),
    (
        "gpl-2.0",
        _LICENSE_KEYWORDS,
        f"{_GPL}{_FSF}{_VERSION_PREFIX}2|version 2 of the {_GPL}",
    ),
    ("gpl-1.0", _LICENSE_KEYWORDS, f"{_GPL}{_FSF}{_VERSION_PREFIX}1"),
    ("gpl-3.0-or-later", "gpl gplv3", f"gpl(?:v|{_VERSION_PREFIX})3(?: 0)?{_OR_LATER}"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"gpl(?:v?|{_VERSION_PREFIX})3"),
    ("gpl-2.0-or-later", "gpl gplv2", f"gpl(?:v|{_VERSION_PREFIX})2(?: 0)?{_OR_LATER}"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"gpl(?:v?|{_VERSION_PREFIX})2"),
    ("gfdl-1.3", "documentation gfdl", f"(?:{_GFDL}|gfdl){_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", "documentation gfdl", f"(?:{_GFDL}|gfdl){_VERSION_PREFIX}1 2"),
    ("gfdl-1.1", "documentation gfdl", f"(?:{_GFDL}|gfdl){_VERSION_PREFIX}1 1"),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl){_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl){_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl){_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl){_VERSION_PREFIX}2 0",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl){_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:development and distribution {_LICENSE}|cddl){_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:development and distribution {_LICENSE}|cddl){_VERSION_PREFIX}1 0",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl){_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl){_VERSION_PREFIX}1 1",
    ),
    ("artistic-2.0", "artistic", f"artistic(?: {_LICENSE})?{_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic(?: {_LICENSE})?{_VERSION_PREFIX}1 0"),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl){_VERSION_PREFIX}3 0",
    ),
    (
        "osl-3.0",
        "osl license licence",
        f"(?:open software {_LICENSE}|osl){_VERSION_PREFIX}3 0",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {_LICENSE}|ecl){_VERSION_PREFIX}2 0",
    ),
    (
        "cpl-1.0",
        "cpl license licence",
        f"(?:common public {_LICENSE}|cpl){_VERSION_PREFIX}1 0",
    ),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE}|lppl){_VERSION_PREFIX}1 3[abc]?",
    ),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:(?:sil )?open font {_LICENSE}|ofl){_VERSION_PREFIX}1 1",
    ),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}(?:{_VERSION_PREFIX}1 0)?"),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {_LICENSE}|busl){_VERSION_PREFIX}1 1",
    ),
    (
        "sspl-1.0",
        "server sspl",
        f"server side public {_LICENSE}|sspl{_VERSION_PREFIX}1",
    ),
    (
        "elastic-2.0",
        "elastic elv2",
        f"elastic {_LICENSE}{_VERSION_PREFIX}2(?: 0)?|elv2",
    ),
    (
        "upl-1.0",
        "permissive upl",
        f"universal permissive {_LICENSE}|upl{_VERSION_PREFIX}1 0",
    ),
    ("cecill-2.1", "cecill", f"cecill(?: {_LICENSE})?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("mulanpsl-2.0", "mulan mulanpsl", f"mulan ?psl{_VERSION_PREFIX}2"),
    ("zpl-2.1", "zope zpl", f"(?:zope public {_LICENSE}|zpl){_VERSION_PREFIX}2 1"),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {_LICENSE}|apsl){_VERSION_PREFIX}2 0",
    ),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE}{_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("blueoak-1.0.0", "oak blueoak", f"blue oak model {_LICENSE}|blueoak 1 0 0"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4 clause|original) bsd {_LICENSE}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3 clause|new|modified|revised) bsd {_LICENSE}",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:2 clause|simplified) bsd {_LICENSE}",
    ),
    ("0bsd", "bsd 0bsd", f"0bsd|bsd zero clause|zero clause bsd(?: {_LICENSE})?"),
    ("mit-0", "attribution", "mit no attribution"),
    (
        "cc-by-nc-nd-4.0",
        "commons cc",
        f"(?:{_CC}{_NC}{_ND}|cc by nc nd)(?: {_LICENSE})?{_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nc-sa-4.0",
        "commons cc",
        f"(?:{_CC}{_NC}{_SA}|cc by nc sa)(?: {_LICENSE})?{_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nc-4.0",
        "commons cc",
        f"(?:{_CC}{_NC}|cc by nc)(?: {_LICENSE})?{_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nd-4.0",
        "commons cc",
        f"(?:{_CC}{_ND}|cc by nd)(?: {_LICENSE})?{_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-sa-4.0",
        "commons cc",
        f"(?:{_CC}{_SA}|cc by sa)(?: {_LICENSE})?{_VERSION_PREFIX}4 0",
    ),
    ("cc-by-4.0", "commons cc", f"(?:{_CC}|cc by)(?: {_LICENSE})?{_VERSION_PREFIX}4 0"),
    (
        "cc-by-nc-nd-3.0",
        "commons cc",
        f"(?:{_CC}{_NC}{_ND}|cc by nc nd)(?: {_LICENSE})?{_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-sa-3.0",
        "commons cc",
        f"(?:{_CC}{_NC}{_SA}|cc by nc sa)(?: {_LICENSE})?{_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-3.0",
        "commons cc",
        f"(?:{_CC}{_NC}|cc by nc)(?: {_LICENSE})?{_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nd-3.0",
        "commons cc",
        f"(?:{_CC}{_ND}|cc by nd)(?: {_LICENSE})?{_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-sa-3.0",
        "commons cc",
        f"(?:{_CC}{_SA}|cc by sa)(?: {_LICENSE})?{_VERSION_PREFIX}3 0",
    ),
    ("cc-by-3.0", "commons cc", f"(?:{_CC}|cc by)(?: {_LICENSE})?{_VERSION_PREFIX}3 0"),
    (
        "cc-by-sa-2.5",
        "commons cc",
        f"(?:{_CC}{_SA}|cc by sa)(?: {_LICENSE})?{_VERSION_PREFIX}2 5",
    ),
    ("cc-by-2.5", "commons cc", f"(?:{_CC}|cc by)(?: {_LICENSE})?{_VERSION_PREFIX}2 5"),
    (
        "cc-by-sa-2.0",
        "commons cc",
        f"(?:{_CC}{_SA}|cc by sa)(?: {_LICENSE})?{_VERSION_PREFIX}2 0",
    ),
    ("cc-by-2.0", "commons cc", f"(?:{_CC}|cc by)(?: {_LICENSE})?{_VERSION_PREFIX}2 0"),
    (
        "cc0-1.0",
        "commons cc0",
        "(?:creative commons )?cc0(?: 1 0)?|creative commons zero",
    ),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    (
        "pddl-1.0",
        "dedication pddl",
        f"public domain dedication and {_LICENSE}|pddl{_VERSION_PREFIX}1 0",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "agreement cdla",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {_LICENSE}|ogl(?: uk)?){_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        f"datenlizenz deutschland(?: –)? namensnennung(?:{_VERSION_PREFIX}2 0)?",
    ),
    ("etalab-2.0", "ouverte etalab", f"(?:licence ouverte|etalab){_VERSION_PREFIX}2 0"),
)

# These three license families are reported wherever their names appear, regardless of context.
FAMILY_RULES = _build_rule_tier(
    0.7,
    ("mit", "license", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "license", "general public license"),
)

NAME_RULES = _build_rule_tier(
    0.6,
    (
        "mit",
        "licence licensed licenced",
        "mit licen(?:ce|[sc]ed)|licen[sc]ed under (?:the )?mit",
    ),
    ("mit", "expat x11", f"(?:expat|x11) {_LICENSE}"),
    ("mit", "lizenz licence licencia", "mit lizenz|licen(?:ce|cia) mit"),
    ("apache", "apache", f"apache (?:software {_LICENSE}|licence|licen[sc]ed)"),
    ("agpl", "affero agpl", f"{_AGPL}|(?:gnu )?agpl"),
    ("lgpl", "lesser library lgpl", f"{_LGPL}|(?:gnu )?lgpl"),
    ("gpl", "licence gpl", "general public licence|(?:gnu|the) gpl|gpl licen[sc]ed?"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("gfdl", "documentation gfdl", f"{_GFDL}|gfdl"),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]ed?"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("isc", "isc", "isc licen[sc]ed?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    (
        "cddl",
        "distribution cddl",
        f"development and distribution {_LICENSE}|cddl {_LICENSE}",
    ),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    (
        "artistic",
        "perl",
        f"perl artistic {_LICENSE}|under the same terms as perl itself",
    ),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}|under the same terms as ruby"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("cecill", "cecill", "cecill"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail creativeml", "creativeml open rail m|openrail(?: m)?"),
    ("commons-clause", "commons", "commons clause"),
    ("lal", "libre license licence", f"licence art libre|free art {_LICENSE}"),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("cc-by-nc-nd", "commons cc", f"{_CC}{_NC}{_ND}|cc by nc nd"),
    ("cc-by-nc-sa", "commons cc", f"{_CC}{_NC}{_SA}|cc by nc sa"),
    ("cc-by-nc", "commons cc", f"{_CC}{_NC}|cc by nc"),
    ("cc-by-nd", "commons cc", f"{_CC}{_ND}|cc by nd"),
    ("cc-by-sa", "commons cc", f"{_CC}{_SA}|cc by sa"),
    ("cc-by", "commons cc", f"{_CC}|cc by {_LICENSE}"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|paternité|atribución|reconocimiento)",
    ),
    ("creative-commons", "commons", "creative commons"),
    (
        "public-domain",
        "domain",
        "(?:is in|released into|dedicated to|placed in) the public domain",
    ),
    (
        "public-domain",
        "gemeinfrei domaine dominio",
        "gemeinfrei|domaine public|dominio público",
    ),
    (
        "public-domain",
        "government",
        "work of the (?:united states|u s|us)(?: federal)? government",
    ),
)

RESTRICTION_RULES = _build_rule_tier(
    0.5,
    (
        "no-ai-training",
        "train training",
        "(?:may|must) not be used (?:to train|for training) ai",
    ),
    ("no-text-mining", "mining", "(?:including those|rights) for text and data mining"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous (?:les )?droits r[eé]serv[eé]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed copying(?: [^ ]+){0,12}? prohibited",
    ),
    ("proprietary", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "proprietary",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("eula", "agreement eula", f"end user {_LICENSE} agreement|eula"),
    (
        "non-commercial",
        "commercial noncommercial",
        "non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is prohibited",
    ),
    (
        "research-only",
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
)

HINT_RULES = _build_rule_tier(
    0.2,
    (
        "license-file",
        "license licence copying",
        f"see (?:the )?(?:{_LICENSE}|copying)(?: txt)? file",
    ),
    ("dual-licensed", "dual", "dual licen[sc]ed"),
    ("copyright-notice", "copyright", "copyright(?: c| ©)? (?:19|20)[0-9]{2}"),
    ("copyright-notice", "©", "© (?:19|20)[0-9]{2}"),
)

RULES = (
    *SUPPRESSION_RULES,
    *SPDX_RULES,
    *LICENSE_TEXT_RULES,
    *URL_RULES,
    *VERSION_RULES,
    *FAMILY_RULES,
    *NAME_RULES,
    *RESTRICTION_RULES,
    *HINT_RULES,
)
