"""Licence detection rules, grouped from highest to lowest priority.

Patterns are regular expressions over lowercase words separated by single spaces, so "Apache-2.0"
is normalized to ``apache 2 0``. They match whole words, and ``@`` marks the required keyword.
Labels are lowercase SPDX identifiers, or the licence family name when no version is stated.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A licence detection rule. Unlabelled rules only suppress overlapping matches."""

    label: str | None
    pattern: str
    priority: int = 0
    confidence: float = 0.5

    def __post_init__(self) -> None:
        if self.pattern.count("@") != 1 or not re.search(
            r"@\w+($| |\( )", self.pattern
        ):
            raise ValueError(
                f"exactly one whole word must be marked with @: {self.pattern}"
            )

    @property
    def keyword(self) -> str:
        """The word that must be present for the rule to match."""
        return re.search(r"@(\w+)", self.pattern)[1]


_VERSION_PREFIX = "(version |ver |v |v)?"
_LICENSE = "licen[sc]e"
_GPL_NAME = f"general public {_LICENSE}"
_OR_LATER = "or (at your option )?(any )?(later|newer|higher)( version)?"
_BY_FSF = "as published by the free software foundation( either)? version"
_CC = f"creative @commons( {_LICENSE})? attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"
_CC_VERSION = "( [1-4] [05])?( international| unported| generic)?"
_CC_URL = "@creativecommons org licenses"
_OSI_URL = "@opensource org licenses?"
_SPDX_PREFIX = f"@spdx {_LICENSE} identifier"
_NEGATION_PREFIX = (
    "(not|never|no longer) (licensed|released|distributed|covered) (under|by)( the)?"
)

_NEGATIONS = (
    (None, f"{_NEGATION_PREFIX} @mit( {_LICENSE})?"),
    (None, f"{_NEGATION_PREFIX} @apache( {_LICENSE})?"),
    (None, f"{_NEGATION_PREFIX}( gnu)? @gpl"),
    (None, f"{_NEGATION_PREFIX}( gnu)? @lgpl"),
    (None, f"{_NEGATION_PREFIX}( gnu)? @agpl"),
    (None, f"{_NEGATION_PREFIX}( gnu)?( lesser| affero)? @{_GPL_NAME}"),
    (None, f"{_NEGATION_PREFIX} @bsd( {_LICENSE})?"),
    (None, f"{_NEGATION_PREFIX}( a)? creative @commons"),
    (None, f"{_NEGATION_PREFIX} @cc by"),
    (None, "(not|no longer) in the public @domain"),
)

_SPDX_TAGS = (
    ("mit-0", f"{_SPDX_PREFIX} mit 0"),
    ("mit", f"{_SPDX_PREFIX} mit"),
    ("apache-2.0", f"{_SPDX_PREFIX} apache 2 0"),
    ("gpl-2.0-or-later", f"{_SPDX_PREFIX} gpl 2 0 or later"),
    ("gpl-3.0-or-later", f"{_SPDX_PREFIX} gpl 3 0 or later"),
    ("gpl-2.0", f"{_SPDX_PREFIX} gpl 2 0( only)?"),
    ("gpl-3.0", f"{_SPDX_PREFIX} gpl 3 0( only)?"),
    ("bsd-2-clause", f"{_SPDX_PREFIX} bsd 2 clause"),
    ("bsd-3-clause", f"{_SPDX_PREFIX} bsd 3 clause"),
    ("isc", f"{_SPDX_PREFIX} isc"),
    ("zlib", f"{_SPDX_PREFIX} zlib"),
    ("x11", f"{_SPDX_PREFIX} x11"),
    ("ncsa", f"{_SPDX_PREFIX} ncsa"),
    ("curl", f"{_SPDX_PREFIX} curl"),
    ("openssl", f"{_SPDX_PREFIX} openssl"),
    ("postgresql", f"{_SPDX_PREFIX} postgresql"),
    ("python-2.0", f"{_SPDX_PREFIX} (python|psf) 2 0"),
    ("ruby", f"{_SPDX_PREFIX} ruby"),
    ("vim", f"{_SPDX_PREFIX} vim"),
    ("w3c", f"{_SPDX_PREFIX} w3c"),
)

# Phrases from the licence texts and their recommended notices.
_LICENSE_PHRASES = (
    (
        "bsl-1.0",
        "granted free of charge to any person or @organization obtaining a copy",
    ),
    (
        "ofl-1.1",
        "any person @obtaining a copy of the font software to use study copy merge embed",
    ),
    (
        "unicode-dfs",
        "any person @obtaining a copy of (the unicode )?data files and any associated",
    ),
    (
        "mit",
        "permission is hereby granted free of charge to any person @obtaining a copy of this",
    ),
    (
        "mit",
        "permission notice shall be included in all copies or @substantial portions",
    ),
    (
        "isc",
        "modify and( or)? distribute this software for any purpose with or without @fee",
    ),
    (
        "hpnd",
        "distribute this software and its documentation for any purpose and without @fee is",
    ),
    (
        "postgresql",
        "documentation for any purpose without @fee and without a written agreement",
    ),
    (
        "bsd",
        "@redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "may be used to @endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "all @advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "unless required by applicable law or @agreed to in writing software",
    ),
    (
        "apache-2.0",
        "licensed to the @apache software foundation asf under one or more contributor",
    ),
    ("apache-2.0", "terms and conditions for use @reproduction and distribution"),
    (
        "agpl-3.0-or-later",
        f"(gnu )?@affero {_GPL_NAME} {_BY_FSF} 3 of the {_LICENSE} {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        f"(gnu )?@lesser {_GPL_NAME} {_BY_FSF} 3 of the {_LICENSE} {_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        f"(gnu )?@lesser {_GPL_NAME} {_BY_FSF} 2 1 of the {_LICENSE} {_OR_LATER}",
    ),
    (
        "lgpl-2.0-or-later",
        f"(gnu )?library @{_GPL_NAME} {_BY_FSF} 2 of the {_LICENSE} {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        f"gnu @{_GPL_NAME} {_BY_FSF} 3( of the {_LICENSE})? {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        f"gnu @{_GPL_NAME} {_BY_FSF} 2( of the {_LICENSE})? {_OR_LATER}",
    ),
    ("gpl-3.0", f"gnu @{_GPL_NAME} {_BY_FSF} 3"),
    ("gpl-2.0", f"gnu @{_GPL_NAME} {_BY_FSF} 2"),
    (
        "gfdl",
        "with no @invariant sections no front cover texts and no back cover texts",
    ),
    (
        "mpl-2.0",
        f"form is subject to the terms of the @mozilla public {_LICENSE} v 2 0",
    ),
    ("mpl-2.0", "if a copy of the @mpl was not distributed with this file"),
    (
        "unlicense",
        "this is free and @unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "has @waived all copyright and related or neighbou?ring rights"),
    ("zlib", "the origin of this software must not be @misrepresented"),
    ("json", "the software shall be used for good not @evil"),
    ("beerware", "you can buy (me|us) a @beer in return"),
    ("openssl", "includes software developed by the @openssl project"),
    (
        "fsfap",
        "are permitted in any medium without @royalty provided the copyright notice",
    ),
    ("fsful", "gives @unlimited permission to copy( and or)? distribute"),
    ("artistic-1.0-perl", "under the same terms as @perl( 5)? itself"),
    ("ncsa", "to @deal with the software without restriction"),
    ("classpath-exception-2.0", "as subject to the @classpath exception"),
    ("commons-clause", f"@commons clause {_LICENSE} condition"),
)

_VERSIONED_NAMES = (
    ("apache-2.0", f"@apache( software)?( {_LICENSE})? {_VERSION_PREFIX}2 0"),
    ("apache-2.0", f"@apache( software)? {_LICENSE} {_VERSION_PREFIX}2"),
    ("apache-2.0", f"@apache {_VERSION_PREFIX}2 {_LICENSE}d?"),
    ("apache-2.0", "@apache org licenses license 2 0"),
    ("apache-2.0", f"@asl {_VERSION_PREFIX}2 0"),
    ("apache-1.1", f"@apache( software)? {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-1.0", f"@apache( software)? {_LICENSE} {_VERSION_PREFIX}1 0"),
    (
        "agpl-3.0-or-later",
        f"(gnu )?@affero ({_GPL_NAME}|gpl) {_VERSION_PREFIX}3( 0)? {_OR_LATER}",
    ),
    ("agpl-3.0-or-later", f"(gnu )?@agpl {_VERSION_PREFIX}3( 0)? {_OR_LATER}"),
    ("agpl-3.0", f"(gnu )?@affero ({_GPL_NAME}|gpl) {_VERSION_PREFIX}3( 0)?"),
    ("agpl-3.0", f"(gnu )?@agpl {_VERSION_PREFIX}3( 0)?"),
    ("agpl-3.0", "(gnu )?@agplv3"),
    (
        "lgpl-3.0-or-later",
        f"(gnu )?@lesser ({_GPL_NAME}|gpl) {_VERSION_PREFIX}3( 0)? {_OR_LATER}",
    ),
    ("lgpl-3.0-or-later", f"(gnu )?@lgpl {_VERSION_PREFIX}3( 0)? {_OR_LATER}"),
    (
        "lgpl-2.1-or-later",
        f"(gnu )?@lesser ({_GPL_NAME}|gpl) {_VERSION_PREFIX}2 1 {_OR_LATER}",
    ),
    ("lgpl-2.1-or-later", f"(gnu )?@lgpl {_VERSION_PREFIX}2 1 {_OR_LATER}"),
    ("lgpl-3.0", f"(gnu )?@lesser ({_GPL_NAME}|gpl) {_VERSION_PREFIX}3( 0)?"),
    ("lgpl-3.0", f"(gnu )?@lgpl {_VERSION_PREFIX}3( 0)?"),
    ("lgpl-3.0", "(gnu )?@lgplv3"),
    ("lgpl-2.1", f"(gnu )?@lesser ({_GPL_NAME}|gpl) {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", f"(gnu )?@lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "(gnu )?@lgplv2 1"),
    ("lgpl-2.0", f"(gnu )?(library|lesser) @{_GPL_NAME} {_VERSION_PREFIX}2( 0)?"),
    ("lgpl-2.0", f"(gnu )?@lgpl {_VERSION_PREFIX}2( 0)?"),
    ("lgpl-2.0", "(gnu )?@lgplv2"),
    (
        "gpl-3.0-or-later",
        f"(gnu )?@{_GPL_NAME}( gpl)? {_VERSION_PREFIX}3( 0)? {_OR_LATER}",
    ),
    ("gpl-3.0-or-later", f"(gnu )?@gpl {_VERSION_PREFIX}3( 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", f"(gnu )?@gplv3 {_OR_LATER}"),
    (
        "gpl-2.0-or-later",
        f"(gnu )?@{_GPL_NAME}( gpl)? {_VERSION_PREFIX}2( 0)? {_OR_LATER}",
    ),
    ("gpl-2.0-or-later", f"(gnu )?@gpl {_VERSION_PREFIX}2( 0)? {_OR_LATER}"),
    ("gpl-2.0-or-later", f"(gnu )?@gplv2 {_OR_LATER}"),
    ("gpl-3.0", f"(gnu )?@{_GPL_NAME}( gpl)? {_VERSION_PREFIX}3( 0)?"),
    ("gpl-3.0", f"version 3 of the gnu @{_GPL_NAME}"),
    ("gpl-3.0", f"(gnu )?@gpl {_VERSION_PREFIX}3( 0)?"),
    ("gpl-3.0", "(gnu )?@gplv3"),
    ("gpl-3.0", "(gnu )?@gpl3"),
    ("gpl-2.0", f"(gnu )?@{_GPL_NAME}( gpl)? {_VERSION_PREFIX}2( 0)?"),
    ("gpl-2.0", f"version 2 of the gnu @{_GPL_NAME}"),
    ("gpl-2.0", f"(gnu )?@gpl {_VERSION_PREFIX}2( 0)?"),
    ("gpl-2.0", "(gnu )?@gplv2"),
    ("gpl-2.0", "(gnu )?@gpl2"),
    ("gpl-1.0", f"gnu @{_GPL_NAME} (version |v)1( 0)?"),
    ("gfdl-1.3", f"(gnu )?free @documentation {_LICENSE} {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", f"(gnu )?free @documentation {_LICENSE} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", f"@gfdl {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", f"@gfdl {_VERSION_PREFIX}1 2"),
    ("mpl-2.0", f"@mozilla public {_LICENSE}( mpl)? {_VERSION_PREFIX}2( 0)?"),
    ("mpl-2.0", f"@mpl {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", f"@mozilla public {_LICENSE}( mpl)? {_VERSION_PREFIX}1 1"),
    ("mpl-1.1", f"@mpl {_VERSION_PREFIX}1 1"),
    ("epl-2.0", f"@eclipse public {_LICENSE}( epl)? {_VERSION_PREFIX}2( 0)?"),
    ("epl-2.0", f"@epl ({_VERSION_PREFIX}2 0|v20)"),
    ("epl-1.0", f"@eclipse public {_LICENSE}( epl)? {_VERSION_PREFIX}1( 0)?"),
    ("epl-1.0", f"@epl ({_VERSION_PREFIX}1 0|v10)"),
    (
        "cddl-1.1",
        f"common development and @distribution {_LICENSE}( cddl)? {_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        f"common development and @distribution {_LICENSE}( cddl)? {_VERSION_PREFIX}1 0",
    ),
    ("cddl-1.1", f"@cddl {_VERSION_PREFIX}1 1"),
    ("cddl-1.0", f"@cddl {_VERSION_PREFIX}1 0"),
    ("eupl-1.2", f"@european union public {_LICENSE}( eupl)? {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", f"@european union public {_LICENSE}( eupl)? {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", f"@eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", f"@eupl {_VERSION_PREFIX}1 1"),
    ("0bsd", "@0bsd"),
    ("0bsd", f"(zero|0) clause @bsd( {_LICENSE})?"),
    ("0bsd", "@bsd (zero|0) clause"),
    ("bsd-2-clause", "@bsd (2|two) clause"),
    ("bsd-2-clause", f"((2|two) clause|simplified) @bsd( {_LICENSE})?"),
    ("bsd-2-clause", f"@freebsd {_LICENSE}"),
    ("bsd-3-clause", "@bsd (3|three) clause"),
    ("bsd-3-clause", f"(3|three) clause @bsd( {_LICENSE})?"),
    ("bsd-3-clause", f"(new|modified|revised) @bsd {_LICENSE}"),
    ("bsd-3-clause", f"@eclipse distribution {_LICENSE}"),
    ("bsd-4-clause", "@bsd (4|four) clause"),
    ("bsd-4-clause", f"((4|four) clause|original) @bsd {_LICENSE}"),
    ("mit-0", "@mit no attribution"),
    ("mit", f"{_OSI_URL} mit( {_LICENSE})?"),
    ("isc", f"{_OSI_URL} isc"),
    ("zlib", f"{_OSI_URL} zlib"),
    ("cc-by-nc-nd", f"@cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", f"@cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", f"@cc by nc{_CC_VERSION}"),
    ("cc-by-nd", f"@cc by nd{_CC_VERSION}"),
    ("cc-by-sa", f"@cc by sa{_CC_VERSION}"),
    ("cc-by", f"@cc by ([1-4] [05]|{_LICENSE})"),
    ("cc-by-nc-nd", f"{_CC} {_NC} {_ND}{_CC_VERSION}"),
    ("cc-by-nc-sa", f"{_CC} {_NC} {_SA}{_CC_VERSION}"),
    ("cc-by-nc", f"{_CC} {_NC}{_CC_VERSION}"),
    ("cc-by-nd", f"{_CC} {_ND}{_CC_VERSION}"),
    ("cc-by-sa", f"{_CC} {_SA}{_CC_VERSION}"),
    ("cc-by", f"{_CC}{_CC_VERSION}"),
    ("cc-by-nc-nd", f"{_CC_URL} by nc nd"),
    ("cc-by-nc-sa", f"{_CC_URL} by nc sa"),
    ("cc-by-nc", f"{_CC_URL} by nc"),
    ("cc-by-nd", f"{_CC_URL} by nd"),
    ("cc-by-sa", f"{_CC_URL} by sa"),
    ("cc-by", f"{_CC_URL} by"),
    (
        "cc0-1.0",
        "(creative commons )?@cc0( 1 0)?( universal)?( public domain dedication)?",
    ),
    ("cc0-1.0", "creative @commons (zero|public domain dedication)"),
    ("cc0-1.0", "@creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "@creativecommons org publicdomain mark"),
    ("cc-pdm-1.0", "public @domain mark( 1 0)?"),
    ("artistic-2.0", f"@artistic( {_LICENSE})? {_VERSION_PREFIX}2 0"),
    ("artistic-1.0", f"@artistic( {_LICENSE})? {_VERSION_PREFIX}1 0"),
    ("afl-3.0", f"@academic free {_LICENSE}( afl)? {_VERSION_PREFIX}3 0"),
    ("afl-2.1", f"@academic free {_LICENSE}( afl)? {_VERSION_PREFIX}2 1"),
    ("afl-3.0", f"@afl {_VERSION_PREFIX}3 0"),
    ("osl-3.0", f"open @software {_LICENSE}( osl)? {_VERSION_PREFIX}3 0"),
    ("osl-3.0", f"@osl {_VERSION_PREFIX}3 0"),
    ("ecl-2.0", f"@educational community {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("bsl-1.0", f"@boost software {_LICENSE}( {_VERSION_PREFIX}1 0)?"),
    ("bsl-1.0", "@boost org license 1 0"),
    ("bsl-1.0", "@bsl 1 0"),
    ("busl-1.1", f"@business source {_LICENSE}( {_VERSION_PREFIX}1 1)?"),
    ("busl-1.1", "@busl 1 1"),
    ("sspl-1.0", f"@server side public {_LICENSE}"),
    ("sspl-1.0", f"@sspl {_VERSION_PREFIX}1( 0)?"),
    ("elastic-2.0", f"@elastic {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("ofl-1.1", f"(sil )?open @font {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("ofl-1.1", f"(sil )?@ofl {_VERSION_PREFIX}1 1"),
    (
        "lppl-1.3",
        f"@latex project public {_LICENSE}( either)? {_VERSION_PREFIX}1 3[abc]?",
    ),
    ("lppl-1.3", f"@lppl {_VERSION_PREFIX}1 3[abc]?"),
    ("php-3.01", f"@php {_LICENSE} {_VERSION_PREFIX}3 01"),
    ("php-3.01", f"version 3 01 of the @php {_LICENSE}"),
    ("python-2.0", f"@python software foundation {_LICENSE}( {_VERSION_PREFIX}2)?"),
    ("zpl-2.1", f"@zope public {_LICENSE}( zpl)? {_VERSION_PREFIX}2 1"),
    (
        "cecill-2.1",
        f"@cecill( free software {_LICENSE} agreement)? {_VERSION_PREFIX}2 1",
    ),
    ("cecill-b", "@cecill b"),
    ("cecill-c", "@cecill c"),
    ("mulanpsl-2.0", f"@mulan (psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2"),
    ("upl-1.0", f"universal @permissive {_LICENSE}"),
    ("blueoak-1.0.0", f"blue @oak model {_LICENSE}"),
    ("apsl-2.0", f"@apple public source {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("odbl-1.0", f"(open data commons )?open @database {_LICENSE}"),
    ("odbl-1.0", "@odbl"),
    ("odc-by-1.0", f"open data @commons attribution {_LICENSE}"),
    ("odc-by-1.0", "@odc by"),
    ("pddl-1.0", f"public domain @dedication and {_LICENSE}"),
    ("cdla-permissive", f"(cdla|community data {_LICENSE} agreement) @permissive"),
    ("cdla-sharing", f"(cdla|community data {_LICENSE} agreement) @sharing"),
    ("ogl-uk-3.0", f"open @government {_LICENSE} {_VERSION_PREFIX}3( 0)?"),
    ("etalab-2.0", f"licence @ouverte( open licence)? {_VERSION_PREFIX}2 0"),
    ("dl-de-by-2.0", "@datenlizenz deutschland( \\S+)? namensnennung"),
    ("polyform-noncommercial-1.0.0", f"@polyform {_NC}"),
    ("polyform-small-business-1.0.0", "@polyform small business"),
    ("llvm-exception", "with @llvm exceptions?"),
    ("gcc-exception", "@gcc runtime library exception"),
    ("classpath-exception-2.0", "with (the )?@classpath exception"),
)

_FAMILY_NAMES = (
    ("mit", f"@mit( style| x11| expat)? {_LICENSE}d?"),
    ("mit", "(licensed|released|distributed) under( the)? @mit"),
    ("mit", f"{_LICENSE} @mit"),
    ("mit", f"@expat {_LICENSE}"),
    ("apache", f"@apache( software| style)? {_LICENSE}d?"),
    ("agpl", f"(gnu )?@affero ({_GPL_NAME}|gpl)"),
    ("agpl", "(gnu )?@agpl"),
    ("lgpl", f"(gnu )?(lesser|library) @{_GPL_NAME}"),
    ("lgpl", "(gnu )?(lesser|library) @gpl"),
    ("lgpl", "(gnu )?@lgpl"),
    ("gpl", f"(gnu )?@{_GPL_NAME}"),
    ("gpl", f"@gnu public {_LICENSE}"),
    ("gpl", f"(gnu|under( the)?|{_LICENSE}) @gpl"),
    ("gpl", f"@gpl {_LICENSE}d?"),
    ("gpl", "licence @publique générale( gnu)?"),
    ("gpl", "@licencia pública general( de)?( gnu)?"),
    ("gfdl", f"(gnu )?free @documentation {_LICENSE}"),
    ("gfdl", "@gfdl"),
    ("bsd", f"@bsd( style| like)? {_LICENSE}d?"),
    ("bsd", f"{_LICENSE} @bsd"),
    ("mpl", f"@mozilla public {_LICENSE}"),
    ("npl", f"@netscape public {_LICENSE}"),
    ("epl", f"@eclipse public {_LICENSE}"),
    ("cpl", f"@common public {_LICENSE}"),
    ("cpal", f"@common public attribution {_LICENSE}"),
    ("ipl", f"@ibm public {_LICENSE}"),
    ("cddl", f"common development and @distribution {_LICENSE}"),
    ("cddl", "@cddl"),
    ("eupl", f"@european union public {_LICENSE}"),
    ("eupl", "@eupl"),
    ("cecill", "@cecill"),
    ("artistic", f"(perl|under the) @artistic {_LICENSE}"),
    ("afl", f"@academic free {_LICENSE}"),
    ("osl", f"open @software {_LICENSE}"),
    ("ofl", f"open @font {_LICENSE}"),
    ("lppl", f"@latex project public {_LICENSE}"),
    ("ms-pl", f"@microsoft public {_LICENSE}"),
    ("ms-rl", f"@microsoft reciprocal {_LICENSE}"),
    ("isc", f"@isc {_LICENSE}d?"),
    ("zlib", f"@zlib( libpng)? {_LICENSE}"),
    ("x11", f"@x11 {_LICENSE}"),
    ("ncsa", f"@ncsa( open source)? {_LICENSE}"),
    ("openssl", f"@openssl {_LICENSE}"),
    ("openldap", f"@openldap public {_LICENSE}"),
    ("postgresql", f"@postgresql {_LICENSE}"),
    ("php", f"@php {_LICENSE}"),
    ("python-2.0", f"@psf {_LICENSE}"),
    ("ruby", f"@ruby( s)? {_LICENSE}"),
    ("vim", f"@vim {_LICENSE}"),
    ("w3c", f"@w3c (software|document)( and document| notice and)? {_LICENSE}"),
    ("sleepycat", f"@sleepycat {_LICENSE}"),
    ("unicode-dfs", f"@unicode( inc)? {_LICENSE}"),
    ("unlicense", "@unlicense"),
    ("wtfpl", "@wtfpl"),
    ("beerware", f"@beer ware {_LICENSE}"),
    ("beerware", "@beerware"),
    ("hippocratic", f"@hippocratic {_LICENSE}"),
    ("openrail", "@openrail"),
    ("cc-by", "under( a| the)? @cc by"),
    ("cc", f"creative @commons( public)? ({_LICENSE}d?|lizenz)"),
    ("cc", "(licence|licencia|under( a)?) creative @commons"),
)

_RIGHTS_RESERVED_NOTICES = (
    ("all-rights-reserved", "all rights (are )?@reserved"),
    ("all-rights-reserved", "alle rechte @vorbehalten"),
    ("all-rights-reserved", "tous @droits r[éeÉ]serv[éeÉ]s"),
    ("all-rights-reserved", "todos (los derechos|os direitos) @reservados"),
    ("all-rights-reserved", "tutti i diritti (sono )?@riservati"),
    ("all-rights-reserved", "alle rechten @voorbehouden"),
    ("some-rights-reserved", "some rights @reserved"),
    (
        "public-domain",
        "(released|placed|dedicated|is|are|hereby) (in|into|to) the public @domain",
    ),
    ("public-domain", "no (known )?@copyright restrictions"),
    ("proprietary", "@proprietary and confidential"),
    ("proprietary", "confidential and @proprietary"),
    ("proprietary", f"end user {_LICENSE} @agreement"),
    ("proprietary", "unauthori[sz]ed (copying|reproduction)( \\S+){0,10} @prohibited"),
    (
        "proprietary",
        "may (not )?be @reproduced( \\S+){0,16} without( \\S+){0,3} permission",
    ),
    (
        "non-commercial",
        "for (personal (and |or )?)?non @commercial (use|purposes) only",
    ),
    ("non-commercial", "not for @commercial (use|purposes)"),
    ("research-only", "for (academic |non commercial )?@research (use|purposes) only"),
    ("no-redistribution", "(do|may) not @redistribute"),
)


def _build_rules(signatures: tuple, priority: int, confidence: float) -> Iterator[Rule]:
    return (Rule(label, pattern, priority, confidence) for label, pattern in signatures)


RULES = (
    *_build_rules(_NEGATIONS, 6, 0.0),
    *_build_rules(_SPDX_TAGS, 5, 1.0),
    *_build_rules(_LICENSE_PHRASES, 4, 0.95),
    *_build_rules(_VERSIONED_NAMES, 3, 0.9),
    *_build_rules(_FAMILY_NAMES, 2, 0.75),
    *_build_rules(_RIGHTS_RESERVED_NOTICES, 1, 0.6),
)

# Match the MIT, Apache and GPL families by their unversioned names.
PLAIN_NAME_RULES = (
    Rule("mit", "@mit license"),
    Rule("apache", "@apache license"),
    Rule("gpl", "@general public license"),
)
