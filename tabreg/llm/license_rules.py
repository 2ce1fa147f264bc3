"""Signatures of public licences, in order of priority.

One rule a line: label, strength, keyword, expression. Expressions are matched against text in
lower case; a space in them stands for any run of characters between words. A rule is tried
only on texts that contain its keyword, which every match contains too. Strengths: ``text`` for
wording from the licence itself, ``tag`` for machine-readable marks and addresses, ``name`` for
full names, ``hint`` for short names.
"""

from __future__ import annotations

from typing import NamedTuple

STRENGTH = {"text": 1.0, "tag": 0.95, "name": 0.8, "hint": 0.5}

#: What stands between words: ASCII other than digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
IN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


class Rule(NamedTuple):
    label: str
    strength: float
    keyword: str
    pattern: str
    plain: bool


#: Phrases whose every occurrence is reported, whatever else matches there.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

SIGNATURES = r"""
agpl-3.0      text license    gnu affero general public license version 3
agpl-3.0      text remote     interacting with it remotely through a computer network
agpl-3.0      tag  spdx       spdx license identifier agpl 3\.0(?:-only|-or-later|\+)?
agpl-3.0      tag  licenses   gnu\.org/licenses/agpl(?:-3\.0)?
agpl-3.0      hint agpl       agpl ?v?3(?:\.0)?
agpl          name license    affero general public license
agpl          hint agpl       agpl
lgpl-2.1      text license    gnu lesser general public license version 2\.1
lgpl-2.1      tag  spdx       spdx license identifier lgpl 2\.1(?:-only|-or-later|\+)?
lgpl-2.1      tag  licenses   gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1
lgpl-2.1      hint lgpl       lgpl ?v?2\.1
lgpl-3.0      text license    gnu lesser general public license version 3
lgpl-3.0      tag  spdx       spdx license identifier lgpl 3\.0(?:-only|-or-later|\+)?
lgpl-3.0      tag  licenses   gnu\.org/licenses/lgpl-3\.0
lgpl-3.0      hint lgpl       lgpl ?v?3(?:\.0)?
lgpl-2.0      text license    gnu library general public license version 2
lgpl-2.0      tag  spdx       spdx license identifier lgpl 2\.0(?:-only|-or-later|\+)?
lgpl          name license    (?:lesser|library) general public license
lgpl          hint lgpl       lgpl
gpl-3.0       text license    gnu general public license(?: as published by the free software foundation)?(?: either)? version 3
gpl-3.0       text copyleft   the gnu general public license is a free,? copyleft license for software
gpl-3.0       tag  spdx       spdx license identifier gpl 3\.0(?:-only|-or-later|\+)?
gpl-3.0       tag  licenses   gnu\.org/licenses/gpl(?:-3\.0)
gpl-3.0       hint gpl        gpl ?v?3(?:\.0)?
gpl-2.0       text license    gnu general public license(?: as published by the free software foundation)?(?: either)? version 2
gpl-2.0       text license    the licenses for most software are designed to take away your freedom
gpl-2.0       tag  spdx       spdx license identifier gpl 2\.0(?:-only|-or-later|\+)?
gpl-2.0       tag  licenses   gnu\.org/licenses/old-licenses/gpl-2\.0
gpl-2.0       hint gpl        gpl ?v?2(?:\.0)?
gpl-1.0       text license    gnu general public license version 1
gpl-1.0       tag  spdx       spdx license identifier gpl 1\.0(?:-only|-or-later|\+)?
gpl           text redistribute you can redistribute it and or modify it under the terms of the gnu general public license
gpl           text warranty   this program is distributed in the hope that it will be useful but without any warranty
gpl           tag  licenses   gnu\.org/licenses/gpl\.(?:html|txt)
gpl           tag  licenses   you should have received a copy of the gnu general public license along with this program if not see (?:https? )?www\.gnu\.org/licenses
gpl           name license    gnu gpl license
gpl           hint gpl        gnu gpl
gfdl          text license    gnu free documentation license version 1\.[123]
gfdl          tag  spdx       spdx license identifier gfdl 1\.[123](?:-only|-or-later)?
gfdl          tag  gnu        gnu\.org/(?:licenses|copyleft)/fdl
gfdl          name license    free documentation license
apache-2.0    text license    licensed under the apache license,? version 2\.0
apache-2.0    text license    apache license version 2\.0,? january 2004
apache-2.0    text license    you may not use this file except in compliance with the license you may obtain a copy of the license at
apache-2.0    text license    unless required by applicable law or agreed to in writing,? software distributed under the license is distributed on an as is basis
apache-2.0    tag  spdx       spdx license identifier apache 2\.0
apache-2.0    tag  licenses   apache\.org/licenses/license-2\.0
apache-2.0    name license    apache license,?(?: version)? v?2(?:\.0)?
apache-2.0    name license    apache(?: software)? 2(?:\.0)? license
apache-2.0    hint apache     apache[ -]2(?:\.0)?
apache-1.1    text license    apache software license version 1\.1
apache-1.1    text acknowledgment this product includes software developed by the apache software foundation.{0,40} acknowledgment
apache-1.1    tag  spdx       spdx license identifier apache 1\.1
apache-1.0    text license    apache software license version 1\.0
apache-1.0    tag  spdx       spdx license identifier apache 1\.0
apache        name license    apache software license
mit           text permission permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit           text copyright  the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit           text copyright  in no event shall the authors or copyright holders be liable for any claim damages or other liability
mit           tag  spdx       spdx license identifier mit
mit           tag  licenses   opensource\.org/licenses/mit
mit           name license    licensed under(?: the)?(?: terms of)?(?: the)? mit
mit           name licence    mit licence
mit           name license    mit x11 license
mit-0         text license    mit no attribution license
mit-0         tag  spdx       spdx license identifier mit 0
x11           name license    x11 license
x11           tag  spdx       spdx license identifier x11
bsd-4-clause  text advertising all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-4-clause  tag  spdx       spdx license identifier bsd 4 clause
bsd-4-clause  name license    (?:original|4 clause|four clause) bsd license
bsd-3-clause  text endorse    may be used to endorse or promote products derived from this software without specific prior written permission
bsd-3-clause  tag  spdx       spdx license identifier bsd 3 clause
bsd-3-clause  tag  licenses   opensource\.org/licenses/bsd-3-clause
bsd-3-clause  name license    (?:new|revised|modified|3 clause|three clause) bsd license
bsd-3-clause  name license    bsd 3 clause(?: new or revised)? license
bsd-2-clause  tag  spdx       spdx license identifier bsd 2 clause
bsd-2-clause  tag  licenses   opensource\.org/licenses/bsd-2-clause
bsd-2-clause  name license    (?:simplified|freebsd|2 clause|two clause) (?:bsd )?license
bsd-2-clause  name license    bsd 2 clause(?: simplified)? license
0bsd          text permission permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted\.
0bsd          tag  spdx       spdx license identifier 0bsd
0bsd          name license    zero clause bsd license
bsd           text redistribution redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd           text redistributions redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd           text redistributions redistributions in binary form must reproduce the above copyright notice
bsd           tag  licenses   opensource\.org/licenses/bsd-license
bsd           name license    bsd(?: style| like)? license
isc           text permission permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
isc           tag  spdx       spdx license identifier isc
isc           tag  licenses   opensource\.org/licenses/isc
isc           name license    isc license
mpl-2.0       text license    this source code form is subject to the terms of the mozilla public license v 2\.0
mpl-2.0       tag  spdx       spdx license identifier mpl 2\.0(?:-no-copyleft-exception)?
mpl-2.0       tag  mozilla    mozilla\.org/mpl/2\.0
mpl-2.0       name license    mozilla public license,?(?: version| v)? 2(?:\.0)?
mpl-2.0       hint mpl        mpl ?v?2(?:\.0)?
mpl-1.1       text license    the contents of this file are subject to the mozilla public license version 1\.1
mpl-1.1       tag  spdx       spdx license identifier mpl 1\.1
mpl-1.1       name license    mozilla public license,?(?: version| v)? 1\.1
mpl-1.0       tag  spdx       spdx license identifier mpl 1\.0
mpl           name license    mozilla public license
epl-2.0       text license    eclipse public license v(?:ersion)? ?2\.0
epl-2.0       tag  spdx       spdx license identifier epl 2\.0
epl-2.0       tag  eclipse    eclipse\.org/legal/epl-2\.0
epl-1.0       text license    eclipse public license v(?:ersion)? ?1\.0
epl-1.0       tag  spdx       spdx license identifier epl 1\.0
epl-1.0       tag  eclipse    eclipse\.org/legal/epl-v10
epl           name license    eclipse public license
edl           name license    eclipse distribution license
cddl-1.1      name license    common development and distribution license,?(?: cddl)? version 1\.1
cddl-1.1      tag  spdx       spdx license identifier cddl 1\.1
cddl-1.0      name license    common development and distribution license,?(?: cddl)? version 1\.0
cddl-1.0      tag  spdx       spdx license identifier cddl 1\.0
cddl          name license    common development and distribution license
cpl-1.0       tag  spdx       spdx license identifier cpl 1\.0
cpl-1.0       name license    common public license
cpal-1.0      tag  spdx       spdx license identifier cpal 1\.0
cpal-1.0      name license    common public attribution license
eupl-1.2      tag  spdx       spdx license identifier eupl 1\.2
eupl-1.2      name licence    european union public licence,?(?: version| v)?\.? 1\.2
eupl-1.1      tag  spdx       spdx license identifier eupl 1\.1
eupl          name licence    european union public licence
cecill-2.1    tag  spdx       spdx license identifier cecill 2\.1
cecill-b      tag  spdx       spdx license identifier cecill b
cecill-b      name license    cecill b license
cecill-c      tag  spdx       spdx license identifier cecill c
cecill        text abiding    governed by the cecill license under french law and abiding by the rules of distribution of free software
cecill        tag  cecill     cecill\.info
cecill        name license    cecill(?: free software)? license
bsl-1.0       text license    boost software license version 1\.0
bsl-1.0       tag  spdx       spdx license identifier bsl 1\.0
bsl-1.0       tag  license    boost\.org/license_1_0
bsl-1.0       name license    boost software license
zlib          text misrepresented the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib          text altered    altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib          tag  spdx       spdx license identifier zlib
zlib          name license    zlib(?: libpng)? license
libpng        tag  spdx       spdx license identifier libpng(?:-2\.0)?
libpng        name license    (?:png reference library|libpng) license
unlicense     text domain     this is free and unencumbered software released into the public domain
unlicense     tag  spdx       spdx license identifier unlicense
unlicense     tag  unlicense  unlicense\.org
unlicense     name unlicense  the unlicense
wtfpl         text public     do what the fuck you want to public license
wtfpl         tag  spdx       spdx license identifier wtfpl
wtfpl         hint wtfpl      wtfpl
cc0-1.0       text dedicated  has dedicated the work to the public domain by waiving all of (?:his or her|their) rights
cc0-1.0       tag  spdx       spdx license identifier cc0 1\.0
cc0-1.0       tag  creativecommons creativecommons\.org/publicdomain/zero/1\.0
cc0-1.0       name cc0        cc0(?: 1\.0)?(?: universal)?
cc-pdm-1.0    tag  creativecommons creativecommons\.org/publicdomain/mark/1\.0
cc-by-nc-nd   tag  creativecommons creativecommons\.org/licenses/by-nc-nd/[1-4]\.[05]
cc-by-nc-nd   tag  spdx       spdx license identifier cc by nc nd [1-4]\.[05]
cc-by-nc-nd   name commons    creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
cc-by-nc-nd   hint cc-by      cc-by-nc-nd
cc-by-nc-sa   tag  creativecommons creativecommons\.org/licenses/by-nc-sa/[1-4]\.[05]
cc-by-nc-sa   tag  spdx       spdx license identifier cc by nc sa [1-4]\.[05]
cc-by-nc-sa   name commons    creative commons attribution non ?commercial share ?alike
cc-by-nc-sa   hint cc-by      cc-by-nc-sa
cc-by-nc      tag  creativecommons creativecommons\.org/licenses/by-nc/[1-4]\.[05]
cc-by-nc      tag  spdx       spdx license identifier cc by nc [1-4]\.[05]
cc-by-nc      name commons    creative commons attribution non ?commercial
cc-by-nc      hint cc-by      cc-by-nc
cc-by-nd      tag  creativecommons creativecommons\.org/licenses/by-nd/[1-4]\.[05]
cc-by-nd      tag  spdx       spdx license identifier cc by nd [1-4]\.[05]
cc-by-nd      name commons    creative commons attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-sa      tag  creativecommons creativecommons\.org/licenses/by-sa/[1-4]\.[05]
cc-by-sa      tag  spdx       spdx license identifier cc by sa [1-4]\.[05]
cc-by-sa      name commons    creative commons attribution share ?alike
cc-by-sa      hint cc-by      cc-by-sa
cc-by         tag  creativecommons creativecommons\.org/licenses/by/[1-4]\.[05]
cc-by         tag  spdx       spdx license identifier cc by [1-4]\.[05]
cc-by         name commons    creative commons attribution(?: [1-4]\.[05])?(?: international)?
cc            name commons    creative commons license
artistic-2.0  text license    artistic license 2\.0
artistic-2.0  tag  spdx       spdx license identifier artistic 2\.0
artistic-2.0  tag  licenses   opensource\.org/licenses/artistic-license-2\.0
artistic-1.0  tag  spdx       spdx license identifier artistic 1\.0
artistic      name license    artistic license
perl          name terms      under the same terms as perl itself
python-2.0    text license    python software foundation license version 2
python-2.0    tag  spdx       spdx license identifier (?:python|psf) 2\.0
python-2.0    name license    (?:python software foundation|psf) license
ruby          tag  spdx       spdx license identifier ruby
ruby          name license    ruby license
php-3.01      text license    this source file is subject to version 3\.01 of the php license
php-3.01      tag  spdx       spdx license identifier php 3\.01
php           name license    php license
openssl       text openssl    this product includes software developed by the openssl project
openssl       tag  spdx       spdx license identifier openssl
openssl       name license    openssl license
ms-pl         tag  spdx       spdx license identifier ms pl
ms-pl         name license    microsoft public license
ms-rl         tag  spdx       spdx license identifier ms rl
ms-rl         name license    microsoft reciprocal license
ofl-1.1       text license    this font software is licensed under the sil open font license version 1\.1
ofl-1.1       tag  spdx       spdx license identifier ofl 1\.1
ofl-1.1       tag  scripts    scripts\.sil\.org/ofl
ofl-1.1       name license    sil open font license
afl-3.0       tag  spdx       spdx license identifier afl 3\.0
afl-3.0       name license    academic free license
osl-3.0       tag  spdx       spdx license identifier osl 3\.0
osl-3.0       name license    open software license
ecl-2.0       tag  spdx       spdx license identifier ecl 2\.0
ecl-2.0       name license    educational community license
upl-1.0       tag  spdx       spdx license identifier upl 1\.0
upl-1.0       name license    universal permissive license
ncsa          tag  spdx       spdx license identifier ncsa
ncsa          name license    university of illinois(?: ncsa)? open source license
postgresql    tag  spdx       spdx license identifier postgresql
postgresql    name license    postgresql license
vim           tag  spdx       spdx license identifier vim
vim           name license    vim license
qpl-1.0       name license    q public license
sspl-1.0      tag  spdx       spdx license identifier sspl 1\.0
sspl-1.0      name license    server side public license
busl-1.1      tag  spdx       spdx license identifier busl 1\.1
busl-1.1      name license    business source license
elastic-2.0   tag  spdx       spdx license identifier elastic 2\.0
elastic-2.0   name license    elastic license 2\.0
odbl-1.0      tag  spdx       spdx license identifier odbl 1\.0
odbl-1.0      name license    open (?:data commons open )?database license
odc-by-1.0    tag  spdx       spdx license identifier odc by 1\.0
odc-by-1.0    name license    open data commons attribution license
pddl-1.0      name domain     public domain dedication and license
openrail      name license    open ?rail(?: m)? license
public-domain text domain     (?:released|placed|dedicated) (?:in ?)?to the public domain
public-domain name domain     this (?:work|file|software|text) is in the public domain
proprietary   text rights     all rights reserved
proprietary   text confidential (?:proprietary and confidential|confidential and proprietary)
proprietary   text permission no part of this (?:publication|book|work|document) may be reproduced.{0,80} permission
"""


def _expression(text: str) -> str:
    """Spaces become gaps; words must be whole at both ends."""
    return f"(?<!{IN_WORD}){text.replace(' ?', '(?: )?').replace(' ', GAP)}(?!{IN_WORD})"


def licence_rules() -> list[Rule]:
    """Plain phrases first, then the signatures in order of priority."""
    rules = [Rule(label, STRENGTH["name"], "license", _expression(phrase), True) for phrase, label in PHRASES.items()]
    for line in SIGNATURES.strip().splitlines():
        label, strength, keyword, text = line.split(None, 3)
        rules.append(Rule(label, STRENGTH[strength], keyword, _expression(text), False))
    return rules
