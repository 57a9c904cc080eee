"""Ordered signature rules for detecting licence statements.

Patterns are Java regular expressions matched against normalised text: lower-case words joined by
single spaces, with punctuation removed ("GPL-2.0+" becomes "gpl 2 0"). They match whole words, must
not use capturing groups, and must use a literal space exactly where two words meet. Keywords act as
a prefilter, so every possible match of a rule must contain one of its keywords. Labels follow SPDX
identifiers where available.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A licence detection rule. When detections overlap, the higher ``priority`` wins."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float
    is_base: bool = False


# Reusable regex fragments, such as any word, the word "licence", and an optional version prefix.
WORD = r"[^\x20]+"
LIC = "licen[cs]e"
V = "(?:version |ver |v ?)?"
BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
LATER = f"(?:of the {LIC} )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
UNDER = "under(?: the terms of)?(?: the| an?)?"
GPL = f"(?:gnu )?general public {LIC}(?: gpl)?"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LIC}(?: lgpl)?"
AGPL = f"(?:gnu )?affero general public {LIC}(?: agpl)?"
GFDL = f"(?:gnu )?free documentation {LIC}(?: gfdl)?"
CC_BY = "(?:cc by|creative commons attribution|creativecommons org licenses by)"
NC = "(?:nc|non ?commercial)"
SA = "(?:sa|share ?alike)"
ND = "(?:nd|no ?deriv(?:s|atives|ative works))"
GRANT = "permission is hereby granted free of charge to any person"

# Shared keywords. The MIT rules use LIC_WORDS because "mit" is a common German word.
CC_WORDS = "cc commons creativecommons"
LIC_WORDS = "license licence licensed licenced"

# Literal phrases that are always counted and labelled, regardless of overlapping matches.
BASE_PHRASES = [
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
]

# Exceptions and riders. Their names may include the name of the licence they modify.
EXCEPTIONS = [
    ("classpath-exception-2.0", "classpath", "classpath exception(?: 2 0)?"),
    ("gcc-exception-3.1", "gcc", f"gcc (?:runtime library )?exception(?: {V}3 1)?"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("autoconf-exception", "autoconf", "autoconf (?:configure script )?exception"),
    ("bison-exception", "bison", "bison (?:parser skeleton )?exception"),
    ("font-exception-2.0", "font", "gpl font exception|font exception 2 0"),
    ("libtool-exception", "libtool", "libtool exception"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
    ("openjdk-assembly-exception-1.0", "openjdk", "openjdk assembly exception"),
    ("qt-gpl-exception-1.0", "qt", "qt (?:company )?gpl exception"),
    ("qt-lgpl-exception-1.1", "qt", "qt (?:company )?lgpl exception"),
    ("swift-exception", "swift", "swift (?:runtime library )?exception"),
    ("universal-foss-exception-1.0", "foss", "universal foss exception"),
    ("wxwindows-exception-3.1", "wxwindows", f"wxwindows (?:exception|library {LIC})"),
    ("commons-clause", "commons", f"commons clause(?: {LIC} condition)?"),
]

# Licence names that include a version or variant.
VERSIONS = [
    ("agpl-3.0-or-later", "affero", f"{AGPL} {BY_FSF}{V}3(?: 0)? {LATER}"),
    ("agpl-3.0-or-later", "agpl agplv3 agpl3", f"agpl ?v?3(?: 0)? {LATER}"),
    ("agpl-3.0", "affero", f"{AGPL} {BY_FSF}{V}3(?: 0)?"),
    ("agpl-3.0", "agpl agplv3 agpl3", f"agpl(?: {V}|v)?3(?: 0)?"),
    ("agpl-1.0", "affero agpl", f"(?:{AGPL}|agpl) {V}1(?: 0)?"),
    ("lgpl-3.0-or-later", "lesser library", f"{LGPL} {BY_FSF}{V}3(?: 0)? {LATER}"),
    ("lgpl-3.0-or-later", "lgpl lgplv3 lgpl3", f"lgpl ?v?3(?: 0)? {LATER}"),
    ("lgpl-3.0", "lesser library", f"{LGPL} {BY_FSF}{V}3(?: 0)?"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"lgpl(?: {V}|v)?3(?: 0)?"),
    ("lgpl-2.1-or-later", "lesser library", f"{LGPL} {BY_FSF}{V}2 1 {LATER}"),
    ("lgpl-2.1-or-later", "lgpl lgplv2 lgpl2", f"lgpl ?v?2 1 {LATER}"),
    ("lgpl-2.1", "lesser library", f"{LGPL} {BY_FSF}{V}2 1"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"lgpl(?: {V}|v)?2 1"),
    (
        "lgpl-2.0-or-later",
        "lesser library lgpl",
        f"(?:{LGPL}|lgpl) {BY_FSF}{V}2(?: 0)? {LATER}",
    ),
    ("lgpl-2.0", "lesser library lgpl", f"(?:{LGPL}|lgpl) {BY_FSF}{V}2(?: 0)?"),
    ("gpl-3.0-or-later", "general", f"{GPL} {BY_FSF}{V}3(?: 0)? {LATER}"),
    ("gpl-3.0-or-later", "gpl gplv3 gpl3", f"gpl ?v?3(?: 0)? {LATER}"),
    ("gpl-3.0", "general", f"{GPL} {BY_FSF}{V}3(?: 0)?|version 3 of the {GPL}"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"gpl(?: {V}|v)?3(?: 0)?"),
    ("gpl-2.0-or-later", "general", f"{GPL} {BY_FSF}{V}2(?: 0)? {LATER}"),
    ("gpl-2.0-or-later", "gpl gplv2 gpl2", f"gpl ?v?2(?: 0)? {LATER}"),
    ("gpl-2.0", "general", f"{GPL} {BY_FSF}{V}2(?: 0)?|version 2 of the {GPL}"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"gpl(?: {V}|v)?2(?: 0)?"),
    ("gpl-1.0", "general gpl", f"(?:{GPL}|gpl) {BY_FSF}{V}1(?: 0)?"),
    ("gfdl-1.3", "documentation gfdl", f"(?:{GFDL}|gfdl) {V}1 3"),
    ("gfdl-1.2", "documentation gfdl", f"(?:{GFDL}|gfdl) {V}1 2"),
    ("gfdl-1.1", "documentation gfdl", f"(?:{GFDL}|gfdl) {V}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{LIC} {V}2(?: 0)?|apache 2 0|apache 2 {LIC}",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LIC} {V}1 1|apache 1 1 {LIC}"),
    ("apache-1.0", "apache", f"apache (?:software )?{LIC} {V}1 0|apache 1 0 {LIC}"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-1-clause", "bsd", "bsd 1 clause|(?:1|one) clause bsd"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-2-clause", "bsd", "bsd 2 clause|(?:(?:2|two) clause|simplified) bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {LIC}"),
    ("bsd-3-clause-clear", "bsd", "bsd 3 clause clear|clear bsd"),
    (
        "bsd-3-clause",
        "bsd",
        "bsd 3 clause|(?:(?:3|three) clause|new|revised|modified) bsd",
    ),
    ("bsd-4-clause", "bsd", "bsd 4 clause|(?:(?:4|four) clause|original) bsd"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit-0", LIC_WORDS, f"mit 0 {LIC}|{LIC} identifier mit 0"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {LIC}|mpl) {V}2(?: 0)?"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LIC}|mpl) {V}1 1"),
    ("mpl-1.0", "mozilla mpl", f"(?:mozilla public {LIC}|mpl) {V}1 0"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {LIC}|epl) {V}2 0"),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {LIC}|epl) {V}1 0|eclipse org legal epl v10",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {LIC}|cddl) {V}1 1",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {LIC}|cddl) {V}1 0",
    ),
    ("eupl-1.2", "european eupl", f"(?:european union public {LIC}|eupl) {V}1 2"),
    ("eupl-1.1", "european eupl", f"(?:european union public {LIC}|eupl) {V}1 1"),
    ("artistic-2.0", "artistic", f"artistic (?:{LIC} )?{V}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{LIC} )?{V}1 0"),
    ("afl-3.0", "academic afl", f"(?:academic free {LIC}|afl) {V}3 0"),
    ("afl-2.1", "academic afl", f"(?:academic free {LIC}|afl) {V}2 1"),
    ("osl-3.0", "software osl", f"(?:open software {LIC}|osl) {V}3 0"),
    ("osl-2.1", "software osl", f"(?:open software {LIC}|osl) {V}2 1"),
    ("apsl-2.0", "apple apsl", f"(?:apple public source {LIC}|apsl) {V}2 0"),
    ("ecl-2.0", "educational ecl", f"(?:educational community {LIC}|ecl) {V}2 0"),
    ("efl-2.0", "eiffel", f"eiffel forum {LIC} {V}2(?: 0)?"),
    (
        "cecill-2.1",
        "cecill",
        f"cecill (?:free software {LIC} agreement |{LIC} )?{V}2 1",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "lppl-1.3c",
        "latex lppl",
        f"(?:latex project public {LIC}|lppl) (?:either )?{V}1 3c?",
    ),
    ("ofl-1.1", "font ofl", f"(?:(?:sil )?open font {LIC}|ofl) {V}1 1"),
    ("php-3.01", "php", f"php (?:{LIC} )?{V}3 01|version 3 01 of the php {LIC}"),
    (
        "psf-2.0",
        "python psf",
        f"(?:python software foundation|psf) (?:{LIC} )?{V}2(?: 0)?",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {LIC}|zpl) {V}2 1"),
    ("oldap-2.8", "openldap oldap", f"(?:openldap public {LIC}|oldap) {V}2 8"),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"mulan(?: ?psl| permissive software {LIC}) {V}2(?: 0)?",
    ),
    ("elastic-2.0", "elastic elv2", f"elastic (?:{LIC} )?{V}2 0|elv2"),
    ("busl-1.1", "business busl", f"(?:business source {LIC}|busl) {V}1 1"),
    (
        "cern-ohl-s-2.0",
        "cern",
        f"cern (?:ohl s|open hardware {LIC} {V}2 strongly reciprocal)",
    ),
    (
        "cern-ohl-w-2.0",
        "cern",
        f"cern (?:ohl w|open hardware {LIC} {V}2 weakly reciprocal)",
    ),
    ("cern-ohl-p-2.0", "cern", f"cern (?:ohl p|open hardware {LIC} {V}2 permissive)"),
    (
        "cdla-permissive",
        "cdla community",
        f"(?:cdla|community data {LIC} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "cdla community",
        f"(?:cdla|community data {LIC} agreement) sharing",
    ),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {LIC}|ogl(?: uk)?) {V}3(?: 0)?",
    ),
    ("ogl-canada-2.0", "canada", f"(?:open government {LIC}|ogl) canada"),
    (
        "dl-de-by-2.0",
        "datenlizenz dl",
        "datenlizenz deutschland (?:– )?namensnennung|dl de by 2 0",
    ),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    (
        "cc0-1.0",
        "cc0 zero",
        "cc0|(?:cc|creative commons|creativecommons org publicdomain) zero",
    ),
]

# The six Creative Commons licences and their published versions.
CREATIVE_COMMONS = [
    ("cc-by-nc-nd", f"{CC_BY} {NC} {ND}"),
    ("cc-by-nc-sa", f"{CC_BY} {NC} {SA}"),
    ("cc-by-nc", f"{CC_BY} {NC}"),
    ("cc-by-nd", f"{CC_BY} {ND}"),
    ("cc-by-sa", f"{CC_BY} {SA}"),
    ("cc-by", CC_BY),
]
CC_VERSIONS = ["4.0", "3.0", "2.5", "2.0", "1.0"]

# Excerpts from a licence's text or its standard notice.
LICENSE_TEXT_RULES = [
    ("bsl-1.0", "hereby", f"{GRANT} or organization"),
    ("ofl", "font", f"{GRANT} obtaining a copy of the font"),
    ("mit", "hereby", f"{GRANT} obtaining a copy"),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "the names of (?:its|their) contributors may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "artistic-1.0-perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: itself)?",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "us-government-work",
        "government",
        "is a work of the (?:u ?s|united states) government",
    ),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "copying", f"unauthori[sz]ed copying (?:{WORD} ){{0,8}}prohibited"),
    ("no-reproduction", "reproduced", f"no part of this {WORD} may be reproduced"),
    (
        "no-redistribution",
        "redistributed",
        f"may not be (?:{WORD} ){{0,5}}redistributed",
    ),
    (
        "no-ai-training",
        "ai machine",
        "not be used (?:to train|for training) (?:ai|machine)",
    ),
    (
        "no-data-mining",
        "mining",
        "data mining (?:is|are|rights are) (?:prohibited|reserved)",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        "for non ?commercial (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("personal-use-only", "personal", "for (?:your )?personal use only"),
]

# Licence names without a version.
NAMES = [
    ("agpl", "affero agpl", f"{AGPL}|affero gpl|agpl"),
    ("lgpl", "lesser library lgpl", f"{LGPL}|lesser gpl|lgpl"),
    ("gpl", "general gpl", f"{GPL}|(?:gnu|under the) gpl|gpl {LIC}d?"),
    ("gfdl", "documentation gfdl", f"{GFDL}|gfdl"),
    ("apache", "apache", f"apache (?:software )?{LIC}d?"),
    (
        "mit",
        LIC_WORDS,
        f"(?:mit|expat) {LIC}d?|{LIC} (?:identifier )?mit|{LIC}d under mit",
    ),
    ("bsd", "bsd", f"bsd (?:style )?{LIC}d?|{LIC} bsd"),
    ("isc", "isc", f"isc {LIC}|{LIC} (?:identifier )?isc"),
    ("x11", "x11", f"x11 {LIC}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LIC}|{LIC} (?:identifier )?zlib"),
    ("libpng", "libpng", f"libpng {LIC}"),
    ("curl", "curl", f"curl {LIC}"),
    ("icu", "icu", f"icu {LIC}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LIC}"),
    ("bsl-1.0", "boost bsl", f"boost software {LIC}|bsl 1 0"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware ware", f"beer ?ware {LIC}"),
    ("mpl", "mozilla mpl", f"(?:mozilla public|mpl) {LIC}"),
    ("npl", "netscape", f"netscape public {LIC}"),
    ("epl", "eclipse", f"eclipse public {LIC}"),
    ("edl", "eclipse", f"eclipse distribution {LIC}"),
    ("cpl-1.0", "common cpl", f"common public {LIC}|cpl 1 0"),
    ("cpal-1.0", "attribution cpal", f"common public attribution {LIC}|cpal 1 0"),
    ("ipl-1.0", "ibm", f"ibm public {LIC}"),
    ("cddl", "distribution cddl", f"common development and distribution {LIC}|cddl"),
    ("spl-1.0", "sun", f"sun public {LIC}"),
    ("sissl", "sun sissl", f"sun industry standards source {LIC}|sissl"),
    ("eupl", "european eupl", f"european union public {LIC}|eupl"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", f"(?:perl|under the|clarified) artistic {LIC}"),
    ("afl", "academic", f"academic free {LIC}"),
    ("osl", "software", f"open software {LIC}"),
    ("apsl", "apple", f"apple public source {LIC}"),
    ("ms-pl", "microsoft ms", f"microsoft public {LIC}|ms pl"),
    ("ms-rl", "microsoft ms", f"microsoft reciprocal {LIC}|ms rl"),
    ("upl-1.0", "permissive upl", f"universal permissive {LIC}|upl 1 0"),
    ("blueoak-1.0.0", "oak blueoak", f"blue oak model {LIC}|blueoak 1 0 0"),
    ("rpl", "reciprocal", f"reciprocal public {LIC}"),
    ("qpl-1.0", "q qpl", f"q public {LIC}|qpl 1 0"),
    ("lpl", "lucent", f"lucent public {LIC}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LIC}"),
    ("postgresql", "postgresql", f"postgresql {LIC}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {LIC}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {LIC}"),
    ("php", "php", f"php {LIC}"),
    ("ruby", "ruby", f"ruby {LIC}|same terms as ruby"),
    ("erlpl-1.1", "erlang", f"erlang public {LIC}"),
    ("tcl", "tcl", f"tcl (?:tk )?{LIC}"),
    ("vim", "vim", f"vim {LIC}"),
    ("imagemagick", "imagemagick", f"imagemagick {LIC}"),
    ("ftl", "freetype", f"freetype (?:project )?{LIC}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{LIC}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LIC}"),
    ("lppl", "latex lppl", f"latex project public {LIC}|lppl"),
    ("ofl", "font", f"(?:sil )?open font {LIC}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {LIC}"),
    ("ipa", "ipa", f"ipa font {LIC}"),
    ("sspl-1.0", "server sspl", f"server side public {LIC}|sspl"),
    ("busl", "business", f"business source {LIC}"),
    ("elastic", "elastic", f"elastic {LIC}"),
    ("fsl", "functional", f"functional source {LIC}"),
    ("hippocratic", "hippocratic", f"hippocratic {LIC}"),
    ("openrail", "openrail responsible", f"openrail|responsible ai {LIC}"),
    ("odbl-1.0", "database odbl", f"open database {LIC}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {LIC}|odc by"),
    (
        "pddl-1.0",
        "dedication pddl",
        f"public domain dedication (?:and )?{LIC}|pddl 1 0",
    ),
    ("ogl", "government", f"open government {LIC}"),
    ("etalab-2.0", "ouverte etalab", "licence ouverte|etalab 2 0"),
    ("nlod", "norwegian nlod", f"norwegian {LIC} for open government data|nlod"),
    ("opl", "publication", f"open publication {LIC}"),
    ("lal", "art", f"free art {LIC}|licence art libre"),
    ("cc-pdm-1.0", "mark", "public domain mark|creativecommons org publicdomain mark"),
    ("eula", "eula agreement", f"end user {LIC} agreement|eula"),
]

# Fallback hints that licence terms exist when no rule above identifies them.
HINTS = [
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    ("creative-commons", "commons", f"creative commons {LIC}"),
    (
        "public-domain",
        "domain",
        "(?:is in|placed in|released into|dedicated to) the public domain",
    ),
    ("copyright-notice", "copyright ©", "(?:copyright(?: c| ©)?|©) (?:19|20)[0-9]{2}"),
    ("dual-license", "dual", f"dual {LIC}d?"),
    ("commercial-license", "commercial", f"commercial {LIC}"),
    ("unknown-license", "spdx", f"spdx license identifier {WORD}"),
    ("unknown-license", "licensed licenced", f"{LIC}d {UNDER} {WORD}"),
]


def _build_signatures(
    rules, priority: int, confidence: float, is_base: bool = False
) -> list[Signature]:
    return [
        Signature(
            label, tuple(keywords.split()), pattern, priority, confidence, is_base
        )
        for label, keywords, pattern in rules
    ]


_CC_UNVERSIONED_RULES = [
    (label, CC_WORDS, pattern) for label, pattern in CREATIVE_COMMONS
]
_CC_VERSIONED_RULES = [
    (
        f"{label}-{version}",
        CC_WORDS,
        f"{pattern} (?:{LIC} )?{V}{version.replace('.', ' ')}",
    )
    for label, pattern in CREATIVE_COMMONS
    for version in CC_VERSIONS
]

SIGNATURES = (
    *_build_signatures(EXCEPTIONS, priority=4, confidence=0.95),
    *_build_signatures(VERSIONS + _CC_VERSIONED_RULES, priority=3, confidence=0.95),
    *_build_signatures(LICENSE_TEXT_RULES, priority=3, confidence=0.9),
    *_build_signatures(BASE_PHRASES, priority=2, confidence=0.8, is_base=True),
    *_build_signatures(NAMES + _CC_UNVERSIONED_RULES, priority=2, confidence=0.8),
    *_build_signatures(HINTS, priority=1, confidence=0.4),
)
