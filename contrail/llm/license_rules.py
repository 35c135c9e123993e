"""Signatures of licences and rights notices.

Rules read a text's words in lower case with single spaces between them, so
``CC-BY 4.0`` is ``cc by 4 0``. A line ``@ words`` opens a group: its rules are tried
only on texts that hold all these words. The other lines are ``rank label pattern``;
a lower rank is the stronger evidence:

1. an identifier or the words of a grant
2. a licence's name with its version
3. a licence's name
4. words about rights in general
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: How sure a text with a finding of this rank holds such a notice.
CONFIDENCE = {1: 1.0, 2: 0.95, 3: 0.8, 4: 0.5}

#: Always reported, whatever else covers them.
PHRASES = """
@ cc by
3 cc-by cc by
@ general public license
3 gpl general public license
@ all rights reserved
4 reserved all rights reserved
"""

# {L} stands for either spelling of "license"; other braces are doubled.
SIGNATURES = """
@ spdx identifier
1 apache-2.0 spdx {L} identifier apache 2 0
1 mit spdx {L} identifier mit
1 mit-0 spdx {L} identifier mit 0
1 bsd-2-clause spdx {L} identifier bsd 2 clause
1 bsd-3-clause spdx {L} identifier bsd 3 clause
1 0bsd spdx {L} identifier 0bsd
1 isc spdx {L} identifier isc
1 mpl-2.0 spdx {L} identifier mpl 2 0
1 epl-2.0 spdx {L} identifier epl 2 0
1 cc0-1.0 spdx {L} identifier cc0 1 0
1 zlib spdx {L} identifier zlib
1 bsl-1.0 spdx {L} identifier bsl 1 0
1 unlicense spdx {L} identifier unlicense
1 spdx spdx {L} identifier \\S+

@ apache
1 apache-2.0 licensed under the apache {L} version 2 0( the {L} you may not use this file except in compliance)?
1 apache-2.0 www apache org licenses {L} 2 0
2 apache-2.0 apache( software)? {L}( version| v)? 2( 0)?
2 apache-2.0 apache 2 0( {L})?
2 apache-1.1 apache( software)? {L}( version| v)? 1 1
2 apache-1.0 apache( software)? {L}( version| v)? 1 0
3 apache apache( software)? {L}
3 apache (licensed|released|available) under( the)? apache( {L})?
3 apache apache software foundation asf under one or more contributor {L} agreements

@ permission hereby granted
1 mit permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
1 bsl-1.0 permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
1 ofl-1.1 permission is hereby granted free of charge to any person obtaining a copy of the font software
1 mit-style permission is hereby granted( without written agreement)?( and)?( without)? (free|fee|license|to use)
1 isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
1 public-domain-dedication permission is hereby granted to use .{{0,80}}for any purpose

@ mit
2 x11 mit x11 {L}
2 mit-0 mit no attribution( {L})?
2 mit-0 mit 0 {L}
3 mit (the )?mit {L}
3 mit (licensed|released|distributed|available) under( the)?( terms of the)? mit( {L})?
3 mit {L} mit

@ redistribution
1 bsd redistribution and use in source and binary forms with or without modification are permitted

@ bsd
2 bsd-2-clause (bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)( {L})?
2 bsd-3-clause (bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)( {L})?
2 bsd-4-clause (bsd 4 clause|4 clause bsd|four clause bsd|original bsd)( {L})?
2 0bsd (bsd zero clause|zero clause bsd|0 clause bsd)( {L})?
3 bsd bsd( style)? {L}
3 bsd (licensed|released|distributed|available) under( the)?( terms of the)? bsd( {L})?

@ gnu
1 gpl-or-later under the terms of the gnu general public {L} as published by the free software foundation either version \\d of the {L} or at your option any later version
1 lgpl-or-later under the terms of the gnu (lesser|library) general public {L} as published by the free software foundation either version \\d( \\d)? of the {L} or at your option any later version
1 agpl-or-later under the terms of the gnu affero general public {L} as published by the free software foundation either version 3 of the {L} or at your option any later version
1 gpl you should have received a copy of the gnu general public {L}
1 lgpl you should have received a copy of the gnu (lesser|library) general public {L}
1 agpl you should have received a copy of the gnu affero general public {L}
2 gfdl-1.3 gnu free documentation {L}( version| v)? 1 3
2 gfdl-1.2 gnu free documentation {L}( version| v)? 1 2
2 gfdl-1.1 gnu free documentation {L}( version| v)? 1 1
3 gfdl gnu free documentation {L}
3 gnu-all-permissive gnu all permissive {L}
3 gpl gnu (general public {L}|gpl)
3 lgpl gnu (lesser general public {L}|library general public {L}|lgpl)
3 agpl gnu (affero general public {L}|agpl)

@ permission documentation
1 hpnd permission to use copy modify (and )?distribute( and sell)? this software and its documentation for any purpose

@ endorse products
1 bsd-3-clause neither the name of .{{1,120}}nor the names of its contributors may be used to endorse or promote products

@ advertising materials
1 bsd-4-clause all advertising materials mentioning features or use of this software must display

@ copyright source
1 public-domain the authors? disclaims? copyright to this source code

@ expat
3 mit expat {L}

@ perl itself
3 perl same terms as perl itself

@ psf
3 psf psf {L}( agreement)?

@ redistributions
1 bsd redistributions (of source code|in binary form) must (retain|reproduce) the above copyright notice

@ classpath
2 gpl-with-classpath-exception classpath exception

@ linking exception
2 gpl-with-linking-exception (static |dynamic )?linking exception

@ mozilla
1 mpl-2.0 this source code form is subject to the terms of the mozilla public {L} v 2 0
1 mpl-1.1 subject to the mozilla public {L} version 1 1 the {L}
2 mpl-2.0 mozilla public {L}( version| v)? 2( 0)?
2 mpl-1.1 mozilla public {L}( version| v)? 1 1
2 mpl-1.0 mozilla public {L}( version| v)? 1 0
3 mpl mozilla public {L}

@ eclipse
1 epl-2.0 www eclipse org legal epl (2 0|v20)( html)?
1 epl-1.0 www eclipse org legal epl v10( html)?
2 epl-2.0 eclipse public {L}( version| v)? 2( 0)?
2 epl-1.0 eclipse public {L}( version| v)? 1( 0)?
2 edl-1.0 eclipse distribution {L}( version| v)? 1( 0)?
3 epl eclipse public {L}
3 edl eclipse distribution {L}

@ boost
1 bsl-1.0 distributed under the boost software {L} version 1 0
1 bsl-1.0 www boost org {L} 1 0 txt
3 bsl-1.0 boost software {L}

@ public domain
1 unlicense this is free and unencumbered software released into the public domain
1 cc0-1.0 cc0 1 0 universal( cc0 1 0)? public domain dedication
1 public-domain (released|placed|dedicated) (in|into|to) the public domain
2 pdm-1.0 public domain mark( 1 0)?
3 public-domain (is|are) in the public domain
3 pddl public domain dedication( and)? {L}
4 public-domain public domain

@ creative commons
3 cc0 creative commons (zero|cc0)
3 cc creative commons( {L})?
4 cc creative commons

@ cc0
2 cc0-1.0 cc0( version)? 1 0
3 cc0 cc0

@ creativecommons
1 cc0-1.0 creativecommons org publicdomain zero 1 0
1 pdm-1.0 creativecommons org publicdomain mark 1 0
3 cc creativecommons org licenses

@ open data commons
2 odbl-1.0 open data commons open database {L}( odbl)?( v| version)?( 1 0)?
2 odc-by-1.0 open data commons attribution {L}( odc by)?( v| version)?( 1 0)?
2 pddl-1.0 open data commons public domain dedication( and {L})?( pddl)?
3 odc open data commons

@ open database
3 odbl open database {L}

@ open government
2 ogl-3.0 open government {L}( version| v)? 3( 0)?
2 ogl-2.0 open government {L}( version| v)? 2( 0)?
3 ogl open government {L}

@ font
2 ofl-1.1 sil open font {L}( version| v)? 1 1
3 ofl (sil )?open font {L}
3 ufl ubuntu font {L}

@ artistic
2 artistic-2.0 artistic {L}( version| v)? 2( 0)?
2 artistic-1.0 artistic {L}( version| v)? 1( 0)?
3 artistic artistic {L}

@ common development
2 cddl-1.1 common development and distribution {L}( cddl)?( version| v)? 1 1
2 cddl-1.0 common development and distribution {L}( cddl)?( version| v)? 1 0
3 cddl common development and distribution {L}

@ common public
2 cpl-1.0 common public {L}( version| v)? 1 0
2 cpal-1.0 common public attribution {L}( version| v)?( 1 0)?
3 cpl common public {L}

@ european union
2 eupl-1.2 european union public( {L})?( eupl)?( version| v)? 1 2
2 eupl-1.1 european union public( {L})?( eupl)?( version| v)? 1 1
3 eupl european union public {L}

@ microsoft
2 ms-pl microsoft public {L}( ms pl)?
2 ms-rl microsoft reciprocal {L}( ms rl)?
3 microsoft-eula microsoft software {L} terms

@ python
2 psf-2.0 python software foundation {L}( version| v)? 2
3 psf python software foundation {L}

@ altered misrepresented
1 zlib altered source versions must be plainly marked as such and must not be misrepresented as being the original software

@ zlib
2 libpng zlib libpng {L}
3 zlib zlib {L}

@ isc
3 isc isc {L}
3 isc (licensed|released) under( the)? isc( {L})?

@ unlicense
3 unlicense the unlicense
3 unlicense unlicense org

@ wtfpl
2 wtfpl-2 wtfpl( version| v) 2
3 wtfpl wtfpl

@ beerware
3 beerware beerware( {L})?

@ php
2 php-3.01 php {L}( version| v)? 3 01
3 php php {L}

@ ruby
3 ruby (ruby s {L}|ruby {L}|same terms as ruby)

@ openssl
3 openssl openssl {L}

@ curl
3 curl curl {L}

@ postgresql
3 postgresql postgresql {L}

@ vim
3 vim vim {L}

@ academic
2 afl-3.0 academic free {L}( version| v)? 3 0
2 afl-2.1 academic free {L}( version| v)? 2 1
3 afl academic free {L}
4 academic-use for academic( and non ?commercial)? use only

@ open software
2 osl-3.0 open software {L}( version| v)? 3 0
3 osl open software {L}

@ ncsa
3 ncsa (university of illinois )?ncsa open source {L}

@ server side
2 sspl-1.0 server side public {L}( version| v)?( 1)?

@ business source
2 busl-1.1 business source {L}( version| v)? 1 1
3 busl business source {L}

@ elastic
2 elastic-2.0 elastic {L}( version| v)? 2( 0)?
3 elastic elastic {L}

@ commons clause
2 commons-clause commons clause( {L})?( condition)?( v| version)?( 1 0)?

@ polyform
3 polyform polyform (noncommercial|small business|shield|strict|free trial|internal use|perimeter)( {L})?

@ openrail
2 openrail (creativeml |bigscience |bigcode )?openrail( m| s)?( {L})?

@ community agreement
3 model-community-license community {L} agreement

@ cecill
2 cecill-2.1 cecill( free software {L} agreement)?( version| v)? 2 1
3 cecill cecill( b| c)?( {L})?

@ intellectual property
4 ip-notice (protected by|subject to) .{{0,40}}intellectual property (laws?|rights)
4 ip-notice intellectual property of

@ trademark
4 trademark (is|are) (a )?(registered )?trademark of

@ trademarks
4 trademark (is|are) (registered )?trademarks of
4 trademark all( other)? trademarks are( the)? property of their respective owners

@ proprietary
3 proprietary (proprietary and confidential|confidential and proprietary)
4 proprietary proprietary {L}

@ without permission
3 no-reproduction (may not be|no part of .{{0,60}}may be) (reproduced|copied|distributed|published|transmitted|republished) .{{0,120}}without .{{0,40}}permission
3 no-reproduction (reproduction|redistribution|copying|distribution|use) .{{0,80}}without .{{0,40}}permission .{{0,20}}(prohibited|forbidden|not allowed)

@ permission
4 by-permission (used|reprinted|reproduced) (with|by) (kind )?permission

@ copyright
3 copyright-notice (copyright|© copyright|copyright ©)( c)? \\d{{4}}( \\d{{4}})*( by)?( \\S+){{0,3}}
4 copyright copyright( c)?( by)? (\\S+ ){{1,4}}all rights reserved

@ royalty free
4 royalty-free royalty free( {L})?

@ fair use
4 fair-use fair use (notice|act|doctrine|rationale)
"""

#: Families: one rule for every variant and version.
COMMONS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nc": "attribution non ?commercial",
           "by-nd": "attribution no ?deriv(ative)?s?( works)?", "by-nc-sa": "attribution non ?commercial share ?alike",
           "by-nc-nd": "attribution non ?commercial no ?deriv(ative)?s?( works)?"}
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
GNU = {"gpl": ("general public", ("1", "2", "3")), "lgpl": ("(lesser|library) general public", ("2", "2.1", "3")),
       "agpl": ("affero general public", ("1", "3"))}
LICENSE = "licen[cs]e"


class Rule(NamedTuple):
    needs: frozenset[str]
    rank: int
    label: str
    pattern: re.Pattern


def _rule(needs: str, rank: int, label: str, pattern: str) -> Rule:
    return Rule(frozenset(needs.split()), rank, label, re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])"))


def _listed(text: str) -> list[Rule]:
    rules, needs = [], ""
    for line in filter(None, map(str.strip, text.splitlines())):
        if line.startswith("@"):
            needs = line[1:]
        else:
            rank, label, pattern = line.split(" ", 2)
            rules.append(_rule(needs, int(rank), label, pattern.format(L=LICENSE)))
    return rules


def _families() -> list[Rule]:
    rules = []
    for code, name in COMMONS.items():
        short = code.replace("-", " ")
        rules.append(_rule("cc", 3, f"cc-{code}", f"cc {short}"))
        rules.append(_rule("creative commons", 3, f"cc-{code}", f"creative commons {name}( {LICENSE})?"))
        for version in COMMONS_VERSIONS:
            v = version.replace(".", " ")
            rules.append(_rule("cc", 2, f"cc-{code}-{version}", f"cc {short}( version| v)? {v}"))
            rules.append(_rule("creative commons", 2, f"cc-{code}-{version}",
                               f"creative commons {name}( {v}| {LICENSE} {v})( international| unported| generic)?( {LICENSE})?"))
            rules.append(_rule("creativecommons", 1, f"cc-{code}-{version}", f"creativecommons org licenses {short} {v}"))
    for code, (name, versions) in GNU.items():
        rules.append(_rule(code, 3, code, f"{code}( {LICENSE})?"))
        for version in versions:
            v = version.replace(".", " ")
            number = f"( version| v)? {v}( 0)?" if "." not in version else f"( version| v)? {v}"
            rules.append(_rule("general public", 2, f"{code}-{version}", f"(gnu )?{name} {LICENSE}( {code})?{number}"))
            rules.append(_rule(code, 2, f"{code}-{version}", f"{code}{number}"))
            rules.append(_rule(f"{code}v{v.split()[0]}", 2, f"{code}-{version}", f"{code}v{v}"))
            rules.append(_rule("spdx identifier", 1, f"{code}-{version}", f"spdx {LICENSE} identifier {code} {v}( 0)?( only| or later)?"))
    return rules


def phrase_rules() -> list[Rule]:
    return _listed(PHRASES)


def signature_rules() -> list[Rule]:
    """All signatures, the strongest evidence first."""
    return sorted(_listed(SIGNATURES) + _families(), key=lambda r: r.rank)
