"""Signature rules for licenses, in order of priority.

Rules read normalised text: words of lower-case letters and digits with one space between them, so
"GPL-2.0" is "gpl 2 0". ``<2.0>`` stands for a version number with or without "version" or "v".
Labels are SPDX identifiers; those without a number mean any version.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Wording of license texts and of the notices that they ask for: label, keyword, expression.
PASSAGES = r"""
GPL-3.0-or-later      gnu         gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
GPL-2.0-or-later      gnu         gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
GPL-2.0-only          gnu         gnu general public license (?:version 2 )?as published by the free software foundation version 2(?: of the license)?
LGPL-3.0-or-later     lesser      gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
LGPL-2.1-or-later     lesser      gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
AGPL-3.0-or-later     affero      gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
GPL-3.0               copyleft    the gnu general public license is a free copyleft license for software and other kinds of works
GPL-2.0               guarantee   gnu general public license is intended to guarantee your freedom to share and change free software
AGPL-3.0              affero      the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation
LGPL-2.1              lesser      this is the first released version of the lesser gpl
GFDL                  documentation permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
GFDL-no-invariants    invariant   with no invariant sections no front cover texts and no back cover texts
Apache-2.0            apache      licensed under the apache license version 2 0 the license you may not use this (?:file|work|software) except in compliance with the license
Apache-2.0            contributor subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
Apache-1.1            apache      the end user documentation included with the redistribution if any must include the following acknowledg[^ ]+ this product includes software developed by the apache
MIT                   hereby      permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)? to deal in the software without restriction
MIT-0                 hereby      permission is hereby granted free of charge to any person obtaining a copy of this software (?:[^ ]+ ){10,60}do so the software is provided as is
MIT-notice            substantial the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
NCSA                  nor         neither the names of (?:[^ ]+ ){1,20}nor the names of its contributors may be used to endorse or promote products derived from this software
X11                   consortium  the name of the x consortium shall not be used in advertising or otherwise to promote the sale use or other dealings
BSD-4-Clause          advertising all advertising materials mentioning features or use of this software must display the following acknowledg[^ ]+
BSD-3-Clause          endorse     neither the names? of (?:[^ ]+ ){1,20}contributors may be used to endorse or promote products derived from this software without specific prior written permission
BSD                   binary      redistributions? (?:and use )?in (?:source and )?binary forms?(?: with or without modification are permitted provided that| must reproduce the above copyright notice)
ISC                   fee         permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0BSD                  fee         permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
HPND                  fee         permission to use copy modify and distribute this software and its documentation for any purpose (?:and|is hereby granted) without fee
Zlib                  misrepresented the origin of this software must not be misrepresented you must not claim that you wrote the original software
BSL-1.0               organization permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
MPL-2.0               mozilla     this source code form is subject to the terms of the mozilla public license v ?2 0
MPL-1.1               mozilla     the contents of this file are subject to the mozilla public license version 1 1
CDDL-1.0              distribution the contents of this file are subject to the terms of the common development and distribution license
EPL-2.0               eclipse     this program and the accompanying materials are made available under the terms of the eclipse public license(?: v)? 2 0
EPL-1.0               eclipse     this program and the accompanying materials are made available under the terms of the eclipse public license(?: v)? 1 0
EUPL-1.2              eupl        licensed under the eupl version 1 2 or as soon they will be approved by the european commission subsequent versions
Unlicense             unencumbered this is free and unencumbered software released into the public domain
WTFPL                 fuck        you just do what the fuck you want to
Beerware              beer        if we meet some day and you think this stuff is worth it you can buy me a beer in return
JSON                  evil        the software shall be used for good not evil
CC0-1.0               extent      to the extent possible under law (?:[^ ]+ ){1,20}waived all copyright and related or neighboring rights
CC0-1.0               dedicated   the person who associated a work with this deed has dedicated the work to the public domain
OFL-1.1               font        this font software is licensed under the sil open font license version 1 1
OFL-1.1               font        the font software may be modified altered or added to and in particular the designs of glyphs
Artistic-2.0          verbatim    everyone is permitted to copy and distribute verbatim copies of this license document (?:[^ ]+ ){0,30}the copyright holder of a given free software package
PSF-2.0               psf         psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test perform
OpenSSL               openssl     this product includes software developed by the openssl project
Sleepycat             accompanied  redistributions in any form must be accompanied by information on how to obtain complete source code
PostgreSQL            agreement   permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
ODbL-1.0              database    this (?:[^ ]+ ){1,10}is made available under the open database license
ODC-By-1.0            commons     this (?:[^ ]+ ){1,10}is made available under the open data commons attribution license
BUSL-1.1              production  the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
SSPL-1.0              service     if you make the functionality of the program or a modified version available to third parties as a service
Elastic-2.0           hosted      you may not provide the software to third parties as a hosted or managed service
UPL-1.0               associated  permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation and or data
public-domain         domain      (?:is|are|was|been)(?: hereby)? (?:in|placed in|placed into|released into|released to|dedicated to) the public domain
all-rights-reserved   reserved    all rights reserved
"""

#: Names and addresses of licenses, versions before the license as such: label, keywords, name, address.
NAMES = r"""
AGPL-3.0       | affero agpl     | (?:gnu )?affero general public license<3.0>|(?:gnu )?agpl<3.0>        | gnu org licenses agpl 3 0
AGPL           | affero agpl     | (?:gnu )?affero general public license|agpl                            | gnu org licenses agpl
LGPL-3.0       | lesser lgpl     | (?:gnu )?lesser general public license<3.0>|(?:gnu )?lgpl<3.0>         | gnu org licenses lgpl 3 0
LGPL-2.1       | lesser lgpl     | (?:gnu )?lesser general public license<2.1>|(?:gnu )?lgpl<2.1>         | gnu org licenses old licenses lgpl 2 1
LGPL-2.0       | library lgpl    | (?:gnu )?library general public license<2.0>|(?:gnu )?lgpl<2.0>        | gnu org licenses old licenses lgpl 2 0
LGPL           | lesser lgpl     | (?:gnu )?(?:lesser|library) general public license|(?:gnu )?lgpl       | gnu org (?:copyleft|licenses) (?:lgpl|lesser)
GPL-3.0        | general gpl gplv3 | (?:gnu )?general public license<3.0>|(?:gnu )?gpl<3.0>|gplv3           | gnu org licenses gpl 3 0
GPL-2.0        | general gpl gplv2 | (?:gnu )?general public license<2.0>|(?:gnu )?gpl<2.0>|gplv2           | gnu org licenses (?:old licenses )?gpl 2 0
GPL-1.0        | general gpl     | (?:gnu )?general public license<1.0>|(?:gnu )?gpl<1.0>                 | gnu org licenses old licenses gpl 1 0
GPL            | gnu gpl         | gnu general public licen[sc]e|gnu gpl|gpl                              | gnu org (?:copyleft|licenses) gpl
GFDL-1.3       | gfdl documentation | (?:gnu )?free documentation license<1.3>|gfdl<1.3>                     | gnu org licenses fdl 1 3
GFDL-1.2       | gfdl documentation | (?:gnu )?free documentation license<1.2>|gfdl<1.2>                     | gnu org licenses old licenses fdl 1 2
GFDL           | gfdl documentation | (?:gnu )?free documentation license|gfdl                               | gnu org (?:copyleft|licenses) fdl
Apache-2.0     | apache          | apache(?: software)? licen[sc]e<2.0>|apache<2.0>                       | apache org licenses license 2 0
Apache-1.1     | apache          | apache(?: software)? licen[sc]e<1.1>                                   | apache org licenses license 1 1
Apache         | apache          | apache(?: software| public)? licen[sc]e                                | apache org licenses
MIT            | mit expat       | mit licen[sc]e|expat licen[sc]e|mit x11 licen[sc]e                      | opensource org licen[sc]es? mit
X11            | x11             | x11 licen[sc]e                                                         | spdx org licenses x11
NCSA           | ncsa illinois   | university of illinois(?: ncsa)? open source license|ncsa license      | opensource org licen[sc]es? ncsa
BSD-4-Clause   | bsd             | (?:original|4 clause|four clause) bsd(?: licen[sc]e)?|bsd 4 clause      | spdx org licenses bsd 4 clause
BSD-3-Clause   | bsd             | (?:new|modified|revised|3 clause|three clause) bsd(?: licen[sc]e)?|bsd 3 clause(?: licen[sc]e)? | opensource org licen[sc]es? bsd 3 clause
BSD-2-Clause   | bsd freebsd     | (?:simplified|2 clause|two clause) bsd(?: licen[sc]e)?|bsd 2 clause(?: licen[sc]e)?|freebsd license | opensource org licen[sc]es? bsd 2 clause
0BSD           | 0bsd bsd        | 0bsd|(?:zero clause|0 clause) bsd(?: licen[sc]e)?                       | opensource org licen[sc]es? 0bsd
BSD            | bsd             | bsd(?: style)? licen[sc]e                                              | opensource org licen[sc]es? bsd
ISC            | isc             | isc licen[sc]e                                                         | opensource org licen[sc]es? isc
Zlib           | zlib            | zlib(?: libpng)? licen[sc]e                                            | opensource org licen[sc]es? zlib
Libpng         | libpng png      | (?:libpng|png reference library) licen[sc]e                            | libpng org pub png src libpng license
BSL-1.0        | boost           | boost software license(?:<1.0>)?                                       | boost org license 1 0
MPL-2.0        | mozilla mpl     | mozilla public license<2.0>|mpl<2.0>                                   | mozilla org (?:en us )?mpl 2 0
MPL-1.1        | mozilla mpl     | mozilla public license<1.1>|mpl<1.1>                                   | mozilla org (?:en us )?mpl 1 1
MPL-1.0        | mozilla mpl     | mozilla public license<1.0>|mpl<1.0>                                   | mozilla org (?:en us )?mpl 1 0
MPL            | mozilla         | mozilla public licen[sc]e                                              | mozilla org (?:en us )?mpl
EPL-2.0        | eclipse epl     | eclipse public license<2.0>|epl<2.0>                                   | eclipse org legal epl 2 0
EPL-1.0        | eclipse epl     | eclipse public license<1.0>|epl<1.0>                                   | eclipse org legal epl v10
EPL            | eclipse         | eclipse public licen[sc]e                                              | eclipse org legal epl
CDDL-1.1       | cddl distribution | common development and distribution license<1.1>|cddl<1.1>           | spdx org licenses cddl 1 1
CDDL-1.0       | cddl distribution | common development and distribution license(?:<1.0>)?|cddl(?:<1.0>)? | opensource org licen[sc]es? cddl
EUPL-1.2       | eupl european   | european union public licen[sc]e<1.2>|eupl<1.2>                         | joinup ec europa eu (?:[^ ]+ ){1,8}eupl
EUPL-1.1       | eupl european   | european union public licen[sc]e<1.1>|eupl<1.1>                         | ec europa eu idabc eupl
EUPL           | eupl european   | european union public licen[sc]e|eupl                                   | eupl eu
CPL-1.0        | common cpl      | common public license(?:<1.0>)?|cpl<1.0>                                | opensource org licen[sc]es? cpl
IPL-1.0        | ibm             | ibm public license(?:<1.0>)?                                            | opensource org licen[sc]es? ibmpl
APSL-2.0       | apsl apple      | apple public source license(?:<2.0>)?|apsl<2.0>                         | opensource apple com (?:license )?apsl
MS-PL          | microsoft       | microsoft public license                                                | opensource org licen[sc]es? ms pl
MS-RL          | microsoft       | microsoft reciprocal license                                            | opensource org licen[sc]es? ms rl
Artistic-2.0   | artistic        | artistic license<2.0>                                                   | opensource org licen[sc]es? artistic(?: license)? 2 0
Artistic-1.0   | artistic        | artistic license<1.0>                                                   | opensource org licen[sc]es? artistic(?: license)? 1 0
Artistic       | artistic        | (?:perl )?artistic licen[sc]e                                           | dev perl org licenses artistic
PSF-2.0        | python psf      | python software foundation license|psf license|python license           | docs python org (?:3 )?license
Ruby           | ruby            | ruby license                                                            | ruby lang org en about license
PHP-3.01       | php             | php license(?:<3.01>)?                                                  | php net license
Vim            | vim             | vim license                                                             | spdx org licenses vim
TCL            | tcl             | tcl(?: tk)? license                                                     | tcl tk software tcltk license
FTL            | freetype        | freetype(?: project)? license                                           | freetype org license
ICU            | icu             | icu license                                                             | spdx org licenses icu
Unicode-3.0    | unicode         | unicode license(?:<3.0>)?|unicode inc license agreement                 | unicode org (?:license|copyright)
W3C            | w3c             | w3c software(?: notice)?(?: and)?(?: document)? license                 | w3 org consortium legal
ZPL-2.1        | zope            | zope public license(?:<2.1>)?                                           | zope org resources zpl
QPL-1.0        | qpl q           | q public license(?:<1.0>)?|qpl<1.0>                                      | opensource org licen[sc]es? qtpl
LPPL-1.3c      | lppl latex      | latex project public license(?:<1.3>)?|lppl(?:<1.3>)?                   | latex project org lppl
OpenSSL        | openssl         | openssl license                                                         | openssl org source license
Sleepycat      | sleepycat       | sleepycat license                                                       | opensource org licen[sc]es? sleepycat
PostgreSQL     | postgresql      | postgresql licen[sc]e                                                   | postgresql org about licence
curl           | curl            | curl license                                                            | curl se docs copyright
Unlicense      | unlicense       | the unlicense|unlicense                                                 | unlicense org
WTFPL          | wtfpl fuck      | wtfpl|do what the fuck you want to public license                       | wtfpl net
Beerware       | beerware        | beerware(?: license)?                                                   | people freebsd org phk
UPL-1.0        | universal       | universal permissive license(?:<1.0>)?                                  | oss oracle com licenses upl
AFL-3.0        | academic        | academic free license(?:<3.0>)?                                         | opensource org licen[sc]es? afl 3 0
OSL-3.0        | osl open        | open software license(?:<3.0>)?|osl<3.0>                                | opensource org licen[sc]es? osl 3 0
OFL-1.1        | sil ofl font    | (?:sil )?open font license(?:<1.1>)?|sil ofl                            | scripts sil org ofl
CPAL-1.0       | attribution     | common public attribution license(?:<1.0>)?                             | opensource org licen[sc]es? cpal
RPL-1.5        | reciprocal      | reciprocal public license(?:<1.5>)?                                     | opensource org licen[sc]es? rpl
CECILL-2.1     | cecill          | cecill(?: free software)?(?: license)?<2.1>                             | cecill info licences licence cecill v2 1
CECILL-B       | cecill          | cecill b                                                                | cecill info licences licence cecill b
CECILL-C       | cecill          | cecill c                                                                | cecill info licences licence cecill c
CECILL         | cecill          | cecill                                                                  | cecill info
MulanPSL-2.0   | mulan mulanpsl  | mulan(?: permissive software license|psl)<2.0>                          | license coscl org cn mulanpsl2
BUSL-1.1       | business busl   | business source license(?:<1.1>)?|busl<1.1>                             | mariadb com bsl11
SSPL-1.0       | sspl server     | server side public license(?:<1.0>)?|sspl                               | mongodb com licensing server side public license
Elastic-2.0    | elastic         | elastic license<2.0>                                                    | elastic co licensing elastic license
ODbL-1.0       | odbl database   | open database license(?:<1.0>)?|odbl(?:<1.0>)?                           | opendatacommons org licenses odbl
ODC-By-1.0     | odc commons     | open data commons attribution license(?:<1.0>)?|odc by                  | opendatacommons org licenses by
PDDL-1.0       | pddl dedication | public domain dedication and license|pddl                               | opendatacommons org licenses pddl
CDLA-Permissive-2.0 | cdla community | community data license agreement permissive<2.0>|cdla permissive<2.0> | cdla dev permissive 2 0
CDLA-Sharing-1.0    | cdla community | community data license agreement sharing<1.0>|cdla sharing<1.0>       | cdla dev sharing 1 0
OGL-UK-3.0     | ogl government  | open government licen[sc]e<3.0>|ogl<3.0>                                | nationalarchives gov uk doc open government licence version 3
OGL            | government      | open government licen[sc]e                                              | nationalarchives gov uk doc open government licence
etalab-2.0     | etalab ouverte  | licence ouverte(?: open licence)?<2.0>|etalab(?:<2.0>)?                 | etalab gouv fr licence ouverte
CC0-1.0        | cc0 zero        | cc0(?:<1.0>)?|creative commons zero(?:<1.0>)?                           | creativecommons org publicdomain zero 1 0
"""

#: The parts of Creative Commons names, and the versions that the licenses had.
CC_PARTS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?", "sa": "share ?alike"}
CC_KINDS = ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0", "")

_NOTICE = (
    r"(?:dual )?(?:licen[sc]ed|released|distributed|available|provided|published|covered|governed|redistribute it)(?: to you)?(?: and or modify it)?"
    r" (?:under|by|with|subject to)(?: the)?(?: terms(?: and conditions)? of)?(?: the)? "
)


@dataclass(frozen=True)
class Rule:
    """``strength`` is how sure a match makes the label, from 0 to 1."""

    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]
    strength: float


def _rule(label: str, keywords: str, expression: str, strength: float) -> Rule:
    def version(found: re.Match) -> str:
        major, minor = found[1].split(".")
        number = f"{major}(?: 0)?(?! [1-9] )" if minor == "0" else f"{major} {minor}"
        return f"(?: version| ver| v)? v?{number}"

    words = re.sub(r"<([0-9.]+)>", version, expression)
    return Rule(label, frozenset(keywords.encode().split()), re.compile(f"(?<= )(?:{words})(?= )".encode()), strength)


def _names() -> list[tuple[str, str, str, str]]:
    """Label, keywords, name and address of every license."""
    found = [tuple(x.strip() for x in re.split(r" +\| ", line, maxsplit=3)) for line in NAMES.strip().splitlines()]
    for version in CC_VERSIONS:
        for kind in CC_KINDS:
            label = "-".join(["CC", kind.upper().replace(" ", "-"), *([version] if version else [])])
            number, path = (f"<{version}>", " " + version.replace(".", " ")) if version else ("", "")
            spoken = " ".join(CC_PARTS[x] for x in kind.split())
            name = f"cc {kind}(?: international| unported)?{number}|creative commons {spoken}(?: international| unported)?(?: licen[sc]e)?{number}"
            found.append((label, "cc creative", name, f"creativecommons org licenses {kind}{path}"))
    return found


def rules() -> list[Rule]:
    """All rules, the first of which wins where several read the same words.

    License texts come first, then declared identifiers, notices, addresses and bare names.
    """
    found = [_rule(*line.split(maxsplit=2), 1.0) for line in PASSAGES.strip().splitlines()]
    names = _names()
    for label, _, _, _ in names:
        words = re.sub("[^a-z0-9]+", " ", label.lower())
        found.append(_rule(label, "spdx", f"spdx license identifier {words}(?: only| or later)?", 1.0))
    found += [_rule(label, keywords, f"{_NOTICE}(?:{name})", 0.9) for label, keywords, name, _ in names]
    found += [_rule(label, address.split()[0], address, 0.8) for label, _, _, address in names]
    found += [_rule(label, keywords, name, 0.6) for label, keywords, name, _ in names]
    return found
