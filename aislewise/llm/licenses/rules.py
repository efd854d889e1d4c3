"""Licence detection rules, in descending order of priority.

Patterns match whole words in lowercased, space-separated text, so "Apache License, Version 2.0"
is normalised to ``apache license version 2 0``. A pattern is evaluated only on texts that contain
its keyword, so the keyword must appear as a whole word in every possible match.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence detection rule whose ``priority`` is also its confidence in percent.

    Unlabelled rules only suppress other matches. ``base`` rules are reported regardless of overlap.
    """

    label: str | None
    keyword: str
    pattern: str
    priority: int
    base: bool = False


LICENSE = "licen[cs]e"
VERSION = "(?:version |v ?)?"
OR_LATER = "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
GPL = "gnu (?:general )?public licen[cs]e(?: gpl)?"
SPDX = "spdx license identifier"
CC = "creative commons attribution"
NON_COMMERCIAL = "non ?commercial"
SHARE_ALIKE = "share ?alike"
NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"

# Each table lists (label, keyword, pattern).
BASE_PHRASES = (
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "nc", "cc by nc"),
)

NEGATION_PATTERNS = (
    (None, "licensed", r"(?:not|never|no longer) licensed under (?:the |an? )?\S+"),
    (None, "released", r"(?:not|never|no longer) released under (?:the |an? )?\S+"),
    (
        None,
        "distributed",
        r"(?:not|never|no longer) distributed under (?:the |an? )?\S+",
    ),
    (None, "covered", r"(?:not|no longer) covered by (?:the |an? )?\S+"),
    (None, "incompatible", r"incompatible with (?:the )?\S+"),
    (None, "domain", "not (?:yet )?in the public domain"),
)

SPDX_PATTERNS = (
    ("mit", "spdx", f"{SPDX} mit"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("apache-1.1", "spdx", f"{SPDX} apache 1 1"),
    ("apache-2", "spdx", f"{SPDX} apache 2 0"),
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{SPDX} bsd 4 clause"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("zlib", "spdx", f"{SPDX} zlib"),
    ("boost-1", "spdx", f"{SPDX} bsl 1 0"),
    ("gpl-2", "spdx", f"{SPDX} gpl 2 0"),
    ("gpl-2-or-later", "spdx", f"{SPDX} gpl 2 0 or later"),
    ("gpl-3", "spdx", f"{SPDX} gpl 3 0"),
    ("gpl-3-or-later", "spdx", f"{SPDX} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1"),
    ("lgpl-3", "spdx", f"{SPDX} lgpl 3 0"),
    ("agpl-3", "spdx", f"{SPDX} agpl 3 0"),
    ("mpl-2", "spdx", f"{SPDX} mpl 2 0"),
    ("epl-1", "spdx", f"{SPDX} epl 1 0"),
    ("epl-2", "spdx", f"{SPDX} epl 2 0"),
    ("eupl", "spdx", f"{SPDX} eupl 1 [012]"),
    ("cddl", "spdx", f"{SPDX} cddl 1 [01]"),
    ("artistic-2", "spdx", f"{SPDX} artistic 2 0"),
    ("python", "spdx", f"{SPDX} (?:python|psf) 2 0"),
    ("postgresql", "spdx", f"{SPDX} postgresql"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("cc0", "spdx", f"{SPDX} cc0 1 0"),
    ("ofl", "spdx", f"{SPDX} ofl 1 [01]"),
    ("busl", "spdx", f"{SPDX} busl 1 1"),
)

URL_PATTERNS = (
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "mit", "mit license org"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-2", "opensource", "opensource org licenses? apache ?2 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("gpl-2", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("boost-1", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
)

EXACT_NAME_PATTERNS = (
    ("mit", "mit", f"(?:under|terms of) (?:the |an? )?mit(?: x11| expat)? {LICENSE}"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit-0", "mit", "mit no attribution"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("apache-2", "apache", f"apache (?:software |public )?{LICENSE} {VERSION}2(?: 0)?"),
    ("apache-2", "apache", f"apache v?2(?: 0)? {LICENSE}d?"),
    (
        "apache-2",
        "apache",
        "(?:licen[cs]e|licencia|licenza|under(?: the)?) apache v?2(?: 0)?",
    ),
    ("0bsd", "bsd", "(?:zero|0) clause bsd|bsd zero clause"),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd|bsd (?:2|two) clause"),
    ("bsd-2-clause", "bsd", f"simplified bsd {LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd|bsd (?:3|three) clause"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:4|four) clause bsd|bsd 4 clause|original bsd {LICENSE}",
    ),
    ("gpl-1", "gnu", f"{GPL} {BY_FSF}{VERSION}1"),
    ("gpl-2", "gnu", f"{GPL} {BY_FSF}{VERSION}2"),
    ("gpl-2", "gpl", f"gpl {VERSION}2"),
    ("gpl-2", "gplv2", "gplv2"),
    ("gpl-2-or-later", "gnu", f"{GPL} {BY_FSF}{VERSION}2(?: 0)? {OR_LATER}"),
    ("gpl-2-or-later", "gpl", f"gpl {VERSION}2(?: 0)? {OR_LATER}"),
    ("gpl-2-or-later", "gplv2", f"gplv2 {OR_LATER}"),
    ("gpl-3", "gnu", f"{GPL} {BY_FSF}{VERSION}3"),
    ("gpl-3", "gpl", f"gpl {VERSION}3"),
    ("gpl-3", "gplv3", "gplv3"),
    ("gpl-3-or-later", "gnu", f"{GPL} {BY_FSF}{VERSION}3(?: 0)? {OR_LATER}"),
    ("gpl-3-or-later", "gpl", f"gpl {VERSION}3(?: 0)? {OR_LATER}"),
    ("gpl-3-or-later", "gplv3", f"gplv3 {OR_LATER}"),
    ("lgpl-2", "library", f"library general public {LICENSE} {BY_FSF}{VERSION}2"),
    (
        "lgpl-2.1",
        "lesser",
        f"lesser general public {LICENSE} (?:lgpl )?{BY_FSF}{VERSION}2 1",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {VERSION}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-3",
        "lesser",
        f"lesser general public {LICENSE} (?:lgpl )?{BY_FSF}{VERSION}3",
    ),
    ("lgpl-3", "lgpl", f"lgpl {VERSION}3"),
    ("lgpl-3", "lgplv3", "lgplv3"),
    (
        "agpl-3",
        "affero",
        f"affero general public {LICENSE} (?:agpl )?{BY_FSF}{VERSION}3",
    ),
    ("agpl-3", "agpl", f"agpl {VERSION}3"),
    ("agpl-3", "agplv3", "agplv3"),
    ("gfdl-1.2", "gnu", f"gnu free documentation {LICENSE} {VERSION}1 2"),
    ("gfdl-1.3", "gnu", f"gnu free documentation {LICENSE} {VERSION}1 3"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {VERSION}1 1"),
    ("mpl-2", "mozilla", f"mozilla public {LICENSE} {VERSION}2"),
    ("mpl-2", "mpl", f"mpl {VERSION}2 0"),
    ("epl-1", "eclipse", f"eclipse public {LICENSE} {VERSION}1"),
    ("epl-2", "eclipse", f"eclipse public {LICENSE} {VERSION}2"),
    ("artistic-2", "artistic", f"artistic {LICENSE} {VERSION}2"),
    ("boost-1", "boost", f"boost software {LICENSE}"),
    ("cc0", "cc0", f"cc0 (?:1 0|{LICENSE}|public domain)|under (?:the |a )?cc0"),
    ("cc0", "commons", "creative commons (?:zero|cc0)"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{LICENSE})"),
    ("cc-by", "attribution", CC),
    ("cc-by", "namensnennung", "creative commons namensnennung [1-4] [05]"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {SHARE_ALIKE}"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    ("cc-by-sa", "compartirigual", "(?:atribución|reconocimiento) compartirigual"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {NO_DERIVATIVES}"),
    ("cc-by-nc", "attribution", f"{CC} {NON_COMMERCIAL}"),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-nc", "commerciale", f"{CC} pas d(?: |’)utilisation commerciale"),
    ("cc-by-nc", "nocomercial", "(?:atribución|reconocimiento) nocomercial"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-sa", "attribution", f"{CC} {NON_COMMERCIAL} {SHARE_ALIKE}"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-nd", "attribution", f"{CC} {NON_COMMERCIAL} {NO_DERIVATIVES}"),
)

# Phrases unique to the text of one licence or licence family.
LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2",
        "applicable",
        "unless required by applicable law or agreed to in writing",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the name of (?:\S+ ){1,20}?may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use",
    ),
    (
        "isc",
        "fee",
        "this software for any purpose with or without fee is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "boost-1",
        "organization",
        "to any person or organization obtaining a copy of the software",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("sqlite-blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ofl", "font", "with reserved font names?"),
    (
        "agpl-3",
        "interaction",
        "remote network interaction use with the gnu general public license",
    ),
    (
        "fsf-permissive",
        "royalty",
        "are permitted in any medium without royalty provided",
    ),
    ("classpath-exception", "classpath", "(?:with|subject to) the classpath exception"),
    ("llvm-exception", "llvm", "with (?:the )?llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
)

NAME_PATTERNS = (
    ("mit", "mit", f"mit (?:style )?{LICENSE}d?"),
    ("mit", "mit", "(?:licen[cs]e|licencia|licenza|licença) mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("apache", "apache", f"apache (?:software |style )?{LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("gpl", "gnu", GPL),
    ("gpl", "gpl", f"gnu gpl|gpl {LICENSE}d?|under (?:the )?gpl"),
    ("gpl", "publique", "licence publique générale gnu"),
    ("gpl", "licencia", "licencia pública general (?:de )?gnu"),
    ("lgpl", "general", f"(?:lesser|library) general public {LICENSE}"),
    ("lgpl", "lgpl", f"gnu lgpl|lgpl {LICENSE}d?|under (?:the )?lgpl"),
    ("agpl", "affero", f"affero (?:general public {LICENSE}|gpl)"),
    ("agpl", "agpl", f"gnu agpl|agpl {LICENSE}d?|under (?:the )?agpl"),
    ("gfdl", "gnu", f"gnu free documentation {LICENSE}|gnu fdl"),
    ("gfdl", "gfdl", "under (?:the )?gfdl"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {LICENSE}"),
    ("cpl", "common", f"common public {LICENSE}"),
    ("cpal", "attribution", f"common public attribution {LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("eupl", "european", f"european union public {LICENSE}"),
    ("eupl", "eupl", f"under the eupl|eupl {VERSION}1 [012]"),
    ("cecill", "cecill", f"cecill (?:[bc] )?{LICENSE}|licence cecill"),
    ("artistic", "artistic", f"(?:perl|under the|terms of the) artistic {LICENSE}"),
    ("perl", "perl", "same terms as perl(?: 5)? itself"),
    ("ruby", "ruby", f"ruby {LICENSE}|same terms as ruby"),
    ("python", "python", f"python software foundation {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("openldap", "openldap", f"openldap public {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("osl", "software", f"open software {LICENSE} {VERSION}[1-3]"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("upl", "permissive", f"universal permissive {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document|software and document)(?: notice and)? {LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("blue-oak", "oak", f"blue oak model {LICENSE}"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "the unlicense"),
    ("free-art", "art", f"free art {LICENSE}|licence art libre"),
    ("odbl", "database", f"open database {LICENSE}"),
    ("odbl", "odbl", f"under (?:the )?odbl|odbl {VERSION}1 0"),
    ("odc-by", "commons", "open data commons attribution"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE}"),
    ("cdla", "community", f"community data {LICENSE} agreement"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("openrail", "openrail", "(?:creativeml|bigscience|bigcode) openrail"),
    ("openrail", "openrail", f"openrail (?:m )?{LICENSE}"),
    ("sspl", "server", f"server side public {LICENSE}"),
    ("busl", "business", f"business source {LICENSE}"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    ("fsl", "functional", f"functional source {LICENSE}"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|perimeter|small business)",
    ),
    (
        "commons-clause",
        "commons",
        f"commons clause {LICENSE}|with (?:the )?commons clause",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
)

STATEMENT_PATTERNS = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    ("no-copying", "reproduced", r"no part of this (?:\S+ ){1,3}?may be reproduced"),
    ("no-copying", "prohibited", r"unauthori[sz]ed copying (?:\S+ ){0,9}?prohibited"),
    ("no-copying", "redistributed", r"may not be (?:\S+ ){0,5}?redistributed"),
    ("non-commercial", "only", f"{NON_COMMERCIAL} (?:use|purposes) only"),
    ("non-commercial", "commercial", "(?:not for|no) commercial use"),
    (
        "no-model-training",
        "used",
        "not be used (?:to|for) train(?:ing)? (?:ai|machine learning)",
    ),
    (
        "no-model-training",
        "mining",
        "including (?:those |rights )?for text and data mining",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", r"this \S+ is in the public domain"),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("creative-commons", "commons", f"creative commons {LICENSE}"),
    ("creative-commons", "commons", "under (?:a |the )?creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
)

RULES = (
    *(Rule(*signature, priority=99) for signature in NEGATION_PATTERNS),
    *(Rule(*signature, priority=98) for signature in SPDX_PATTERNS),
    *(Rule(*signature, priority=95) for signature in URL_PATTERNS),
    *(Rule(*signature, priority=90, base=True) for signature in BASE_PHRASES),
    *(Rule(*signature, priority=90) for signature in EXACT_NAME_PATTERNS),
    *(Rule(*signature, priority=85) for signature in LICENSE_TEXT_PATTERNS),
    *(Rule(*signature, priority=70) for signature in NAME_PATTERNS),
    *(Rule(*signature, priority=50) for signature in STATEMENT_PATTERNS),
)
