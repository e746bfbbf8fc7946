"""Default notice templates for the licence scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice template.

    Key phrases are enclosed in braces and must all match. The remaining text only contributes to
    the score, and is split on commas, semicolons and parentheses into independently matched
    phrases. Case and all other punctuation are ignored.
    """

    name: str
    label: str
    text: str


# Name-only templates for four licence families.
LICENSE_NAMES = (
    Template("gpl-name", "gpl", "{GNU General Public License}"),
    Template("apache-name", "apache", "{Apache License}"),
    Template("cc-by-name", "cc-by", "{CC BY}"),
    Template("mit-name", "mit", "{MIT License}"),
)

# The opening words of the standard notices of common public licences, and their short forms.
LICENSE_NOTICES = (
    Template(
        "apache-2.0-notice",
        "apache-2.0",
        "Licensed under the {Apache License} {Version 2.0} (the License); you may not use this "
        "file except in compliance with the License",
    ),
    Template(
        "mit-text",
        "mit",
        "{Permission is hereby granted} {free of charge} {to any person obtaining a copy} of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "{without restriction}",
    ),
    Template(
        "bsd-text",
        "bsd",
        "{Redistribution and use in source and binary forms} with or without modification, "
        "{are permitted provided} that the following conditions are met",
    ),
    Template(
        "isc-text",
        "isc",
        "{Permission to use, copy, modify} and/or {distribute this software for any purpose} "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "gpl-2.0-notice",
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; {either version 2} of the License",
    ),
    Template(
        "gpl-3.0-notice",
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, {either version 3} of the License",
    ),
    Template("gpl-2.0-title", "gpl-2.0", "{GNU General Public License} {version 2}"),
    Template("gpl-3.0-title", "gpl-3.0", "{GNU General Public License} {version 3}"),
    Template("lgpl-title", "lgpl", "{GNU Lesser General Public License}"),
    Template("agpl-title", "agpl", "{GNU Affero General Public License}"),
    Template("mpl-title", "mpl", "{Mozilla Public License}"),
    Template("epl-title", "epl", "{Eclipse Public License}"),
    Template("cc-by-title", "cc-by", "{Creative Commons Attribution}"),
    Template(
        "cc-by-nc-title", "cc-by-nc", "{Creative Commons Attribution-NonCommercial}"
    ),
    Template("cc-by-sa-title", "cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc-by-nc-code", "cc-by-nc", "{CC BY-NC}"),
    Template("cc-by-nd-code", "cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-sa-code", "cc-by-sa", "{CC BY-SA}"),
    Template("cc0-code", "cc0", "{CC0 1.0} Universal"),
    Template(
        "unlicense-text",
        "unlicense",
        "This is {free and unencumbered software} {released into the public domain}",
    ),
    Template("rights-reserved", "all-rights-reserved", "{All rights reserved}"),
)

DEFAULT_TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES
