r"""Signatures for detecting licences and rights statements.

A signature is a regular expression matched against normalised text: lowercase words joined by single spaces, so
"Version 2.0" becomes `version 2 0`. Exactly one word in each signature is uppercase. This is the keyword, which
every match must contain. The phrases come from the public licence texts and their standard notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Rule(NamedTuple):
    """A rule that assigns `label` to whole-word matches of `pattern`. When matches overlap, higher `priority` wins."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def parse_rules(priority: int, confidence: float, table: str) -> Iterator[Rule]:
    """Parse rules from a text table with a label and a signature on each line."""
    for line in table.strip().splitlines():
        label, signature = line.split(maxsplit=1)
        keywords = [word for word in re.findall(r"\w+", signature) if word.isupper()]
        if len(keywords) != 1:
            raise ValueError(
                f"a signature needs exactly one whole word in capitals: {signature!r}"
            )
        yield Rule(label, keywords[0].lower(), signature.lower(), priority, confidence)


# Sentences from the licence texts themselves.
_LICENSE_TEXT_SIGNATURES = """
mit             permission is HEREBY granted free of charge to any person obtaining a copy of this software
mit             this permission notice shall be included in all copies or SUBSTANTIAL portions of the software
x11             except as contained in this notice the name of the x CONSORTIUM shall not be used in advertising
ncsa            to deal with the software without RESTRICTION including without limitation the rights to use
isc             permission to use copy modify and( or)? distribute this software for any purpose with or without FEE
hpnd            and its documentation for any purpose and without FEE is hereby granted provided that the above
postgresql      without FEE and without a written agreement is hereby granted
bsd             REDISTRIBUTION and use in source and binary forms with or without modification are permitted
bsd             REDISTRIBUTIONS of source code must retain the above copyright notice
bsd             REDISTRIBUTIONS in binary form must reproduce the above copyright notice
bsd-3           (may|may not) be used to ENDORSE or promote products derived from this software
bsd-3-clear     no express or implied licenses to any party s PATENT rights are granted by this license
bsd-4           all ADVERTISING materials mentioning features or use of this software must display
apache-2        licensed to the apache software foundation ASF under one or more contributor license agreements
apache-2        you may obtain a copy of the license at https? www APACHE org licenses license 2 0
apache-1.1      this product includes software developed by the APACHE software foundation
bsl-1           permission is HEREBY granted free of charge to any person or organization obtaining a copy
zlib            the origin of this software must not be MISREPRESENTED
zlib            altered source versions must be PLAINLY marked as such
unlicense       this is free and UNENCUMBERED software released into the public domain
cc0-1           has WAIVED all copyright and related or neighbou?ring rights
cc0-1           dedicated all copyright and related and NEIGHBORING rights
sqlite-blessing in place of a legal notice here is a BLESSING
beerware        you can buy me a BEER in return
json            the software shall be used for good not EVIL
mpl-2           this source code form is subject to the terms of the MOZILLA public license v 2 0
mpl-2           if a copy of the MPL was not distributed with this file
mpl-2-no-copyleft-exception this source code form is INCOMPATIBLE with secondary licenses
cddl-1          include this CDDL header in each file
fsf-all-permissive copying and distribution of this file with or without modification are permitted in any MEDIUM
fsf-unlimited   the free software foundation gives UNLIMITED permission to copy
classpath-exception subject to the CLASSPATH exception
gcc-exception   the GCC runtime library exception
llvm-exception  with LLVM exceptions?
gfdl            with no INVARIANT sections no front cover texts and no back cover texts
ofl-1.1         neither the FONT software nor any of its individual components
openssl         this product includes software developed by the OPENSSL project
php-3           this source file is subject to version 3 01? of the PHP license
perl            redistribute it and or modify it under the same terms as PERL( 5)? itself
ruby            under the same terms as RUBY( itself)?
lppl            may be distributed and or modified under the conditions of the LATEX project public license
unicode         obtaining a copy of the UNICODE data files
commons-clause  the license does not grant to you the right to SELL the software
elastic-2       you may not provide the software to third parties as a HOSTED or managed service
busl-1.1        the business source LICENSE this document or the license is not an open source license
"""

# Versioned licence names, abbreviations, SPDX identifiers and URLs.
_NOTICE_SIGNATURES = """
mit             under the MIT license
mit             under the terms of the MIT licen[cs]e
mit             (governed by|under) an? MIT( style)? licen[cs]e
mit             (identifier|licenses) MIT
mit-0           (identifier|licenses) MIT 0
mit-0           MIT no attribution
apache-2        APACHE license version 2
apache-2        APACHE (software )?licen[cs]e (version 2 0|v ?2( 0)?|2 0)
apache-2        APACHE (2 0|2 licen[cs]e|org licenses license 2 0)
apache-1.1      APACHE ((software )?licen[cs]e (version )?)?1 1
bsd-0           0BSD
bsd-0           BSD zero clause
bsd-2           BSD (2|two) clause
bsd-2           (2 clause|two clause|simplified) BSD
bsd-2           FREEBSD licen[cs]e
bsd-2-patent    BSD 2 clause( plus)? patent
bsd-3           BSD (3|three) clause
bsd-3           (3 clause|three clause|new|modified|revised) BSD licen[cs]e
bsd-3-clear     BSD 3 clause clear
bsd-4           BSD (4|four) clause
bsd-4           (4 clause|original|old) BSD licen[cs]e
isc             (under the|identifier|licenses) ISC
zlib            (under the|identifier|licenses) ZLIB( libpng)?
bsl-1           BOOST software licen[cs]e (version )?1 0
bsl-1           BSL 1 0
bsl-1           BOOST org license 1 0
mpl-1.1         MOZILLA public licen[cs]e (version |v ?)?1 1
mpl-1.1         MPL (v ?)?1 1
mpl-2           MOZILLA public licen[cs]e (version |v ?)?2( 0)?
mpl-2           MPL (v ?)?2( 0)?
epl-1           ECLIPSE public licen[cs]e (version |v ?)?1 0
epl-1           EPL (1 0|v10)
epl-2           ECLIPSE public licen[cs]e (version |v ?)?2 0
epl-2           EPL (2 0|v20)
edl-1           ECLIPSE distribution licen[cs]e (version |v ?)?1 0
cpl-1           COMMON public licen[cs]e (version |v ?)?1 0
cddl-1          common development and DISTRIBUTION licen[cs]e( cddl)? (version )?1 [01]
cddl-1          CDDL 1 [01]
eupl-1.1        EUPL (version |v ?)?1 1
eupl-1.2        EUPL (version |v ?)?1 2
cecill-2        CECILL (version |v ?)?2( [01])?
cecill-b        CECILL b
cecill-c        CECILL c
artistic-1      ARTISTIC (licen[cs]e )?(version )?1 0
artistic-2      ARTISTIC (licen[cs]e )?(version )?2 0
afl-3           ACADEMIC free licen[cs]e( afl)? (version |v ?)?3 0
osl-3           open SOFTWARE licen[cs]e( osl)? (version |v ?)?3 0
ecl-2           EDUCATIONAL community licen[cs]e (version |v ?)?2 0
upl-1           universal PERMISSIVE licen[cs]e( upl)? (version |v ?)?1 0
ms-pl           MICROSOFT public licen[cs]e
ms-rl           MICROSOFT reciprocal licen[cs]e
psf-2           PYTHON software foundation licen[cs]e( version 2)?
php-3           PHP licen[cs]e (version |v ?)?3 01?
ofl-1.1         open FONT licen[cs]e (version |v ?)?1 1
ofl-1.1         OFL 1 1
lppl            LPPL 1 3[abc]?
mulan-2         MULAN (psl|permissive software license) (version |v ?)?2
blueoak-1       blue OAK model licen[cs]e
wtfpl           WTFPL
unlicense       (under the|identifier|licenses) UNLICENSE
unlicense       UNLICENSE org
sspl-1          server SIDE public licen[cs]e
sspl-1          SSPL (1 0|v ?1)
busl-1.1        BUSINESS source licen[cs]e 1 1
busl-1.1        BUSL 1 1
elastic-2       ELASTIC (licen[cs]e )?(2 0|v2)
commons-clause  COMMONS clause
polyform-nc     POLYFORM noncommercial
polyform-shield POLYFORM shield
hippocratic     HIPPOCRATIC licen[cs]e
openrail        OPENRAIL( m)?
openrail        open RAIL m
odbl-1          open DATABASE licen[cs]e
odbl-1          ODBL
odc-by-1        open data COMMONS attribution licen[cs]e
odc-by-1        ODC by
pddl-1          public domain DEDICATION and licen[cs]e
cdla-permissive CDLA permissive
cdla-sharing    CDLA sharing
ogl-uk          open GOVERNMENT licence (version |v ?)?[123] 0
etalab-2        licence OUVERTE( open licence)?( version)? 2 0
dl-de-by-2      DATENLIZENZ deutschland namensnennung
cc0-1           CC0( 1 0)?( universal)?
cc0-1           CREATIVECOMMONS org publicdomain zero 1 0
cc0-1           creative COMMONS zero
public-domain   CREATIVECOMMONS org publicdomain mark 1 0
public-domain   public DOMAIN mark
cc-by-nc        cc by NC
"""

# Unversioned licence names and plain rights statements.
_NAME_SIGNATURES = """
mit             MIT licen[cs]ed?
mit             (licen[cs]e|lizenz|licencia) MIT
mit             EXPAT licen[cs]e
x11             X11 licen[cs]e
apache          APACHE (software )?licen[cs]ed?
bsd             BSD (style )?licen[cs]ed?
isc             ISC licen[cs]e
ncsa            NCSA open source licen[cs]e
postgresql      POSTGRESQL licen[cs]e
bsl-1           BOOST software licen[cs]e
gpl             (gnu )?GENERAL public licen[cs]e
gpl             (under the|gnu) GPL
gpl             licence PUBLIQUE générale gnu
gpl             LICENCIA pública general (de )?gnu
lgpl            (gnu )?(lesser|library) GENERAL public licen[cs]e
lgpl            (under the|gnu) LGPL
agpl            (gnu )?AFFERO (general public licen[cs]e|gpl)
agpl            (under the|gnu) AGPL
gfdl            GNU free documentation licen[cs]e
mpl             MOZILLA public licen[cs]e
epl             ECLIPSE public licen[cs]e
cddl            common development and DISTRIBUTION licen[cs]e
eupl            EUROPEAN union public licen[cs]e
artistic        perl ARTISTIC licen[cs]e
ofl             open FONT licen[cs]e
lppl            LATEX project public licen[cs]e
ogl-uk          open GOVERNMENT licence
cc              creative COMMONS licen[cs]ed?
cc              (licence|licencia|lizenz) creative COMMONS
public-domain   (released|placed|dedicated|is) (in|into|to) the public DOMAIN
public-domain   dans le DOMAINE public
public-domain   (en el|de) DOMINIO público
public-domain   GEMEINFREI
us-government   work of the (united states|u s|us) (federal )?GOVERNMENT
proprietary     PROPRIETARY and confidential
proprietary     confidential and PROPRIETARY
proprietary     unauthori[sz]ed (copying|reproduction|use|distribution)( [^ ]+){0,10} is strictly PROHIBITED
proprietary     no part of this (publication|book|document|work|website) may be REPRODUCED
proprietary     may not be published broadcast REWRITTEN or redistributed
proprietary     end user licen[cs]e AGREEMENT
non-commercial  for (personal (and )?)?non COMMERCIAL (use|purposes) only
non-commercial  for (research|educational|academic) PURPOSES only
no-ai-training  (may|must|shall) not be USED (to train|for training) (ai|artificial intelligence|machine learning)
no-ai-training  text and data MINING( [^ ]+){0,6} (is prohibited|are reserved)
no-ai-training  NOAI
"""

# Boilerplate phrases that also appear in the headers of many open licences.
_HINT_SIGNATURES = r"""
all-rights-reserved all rights RESERVED
all-rights-reserved alle rechte VORBEHALTEN
all-rights-reserved tous DROITS réservés
all-rights-reserved todos los DERECHOS reservados
all-rights-reserved todos os DIREITOS reservados
all-rights-reserved tutti i DIRITTI riservati
all-rights-reserved alle RECHTEN voorbehouden
cc                  some rights RESERVED
copyright           COPYRIGHT (c |© ?)?(19|20)\d\d
"""

# The GNU licences: abbreviation, full name and published versions.
_GNU_LICENSES = (
    ("gpl", "GENERAL public", ("1", "2", "3")),
    ("lgpl", "(lesser|library) GENERAL public", ("2", "2.1", "3")),
    ("agpl", "AFFERO general public", ("1", "3")),
    ("gfdl", "free DOCUMENTATION", ("1.1", "1.2", "1.3")),
)
# The Creative Commons licences: conditions beyond attribution, their names, and published versions.
_CC_CONDITIONS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))
_CC_NAMES = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(s|atives|ative works)",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _gnu_notices() -> Iterator[str]:
    publisher_clause = "( as published by the free software foundation)?( either)?"
    or_later_clause = "( of the license)? or( at your option)?( any)? (later|newer)"
    for abbreviation, name, versions in _GNU_LICENSES:
        for version in versions:
            major, _, minor = version.partition(".")
            minor_pattern = f" {minor}" if minor else "( 0)?"
            for signature in (
                f"(gnu )?{name} licen[cs]e{publisher_clause} (version |v ?){major}{minor_pattern}",
                f"{abbreviation.upper()} (version |v ?)?{major}{minor_pattern}",
                f"{abbreviation.upper()}V{major}{minor_pattern}",
            ):
                yield f"{abbreviation}-{version} {signature}"
                yield f"{abbreviation}-{version}-or-later {signature}{or_later_clause}"


def _creative_commons_notices() -> Iterator[str]:
    for conditions in _CC_CONDITIONS:
        label = "-".join(["cc-by", *conditions])
        abbreviation = " ".join(["by", *conditions])
        name = " ".join(
            ["creative COMMONS attribution", *map(_CC_NAMES.get, conditions)]
        )
        for signature in (
            f"CC {abbreviation}",
            name,
            f"CREATIVECOMMONS org licenses {abbreviation}",
        ):
            yield f"{label} {signature}"
            for version in _CC_VERSIONS:
                yield f"{label}-{version.removesuffix('.0')} {signature} {version.replace('.', ' ')}"


RULES = (
    *parse_rules(4, 1.0, _LICENSE_TEXT_SIGNATURES),
    *parse_rules(3, 0.9, _NOTICE_SIGNATURES),
    *parse_rules(3, 0.9, "\n".join([*_gnu_notices(), *_creative_commons_notices()])),
    *parse_rules(2, 0.7, _NAME_SIGNATURES),
    *parse_rules(1, 0.4, _HINT_SIGNATURES),
)
