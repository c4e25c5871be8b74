"""Default notice templates for license scanning."""

# (label, template) pairs for phrases that identify a license family in any context.
BASE_NOTICES = (
    ("cc-by", "{CC BY}"),
    ("gpl", "{General Public License}"),
    ("reserved", "{All rights reserved}"),
)

# The base notices plus those of common public licenses. Phrases in braces are required.
NOTICES = (
    *BASE_NOTICES,
    (
        "cc-by",
        "licensed under a {Creative Commons Attribution} 4.0 International License",
    ),
    ("cc-by-nc", "{CC BY-NC}"),
    ("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    ("cc-by-nd", "{CC BY-ND}"),
    ("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    ("cc-by-sa", "{CC BY-SA}"),
    ("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    ("cc0", "{CC0 1.0}"),
    ("gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"),
    ("gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"),
    (
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; either {version 2} of the License, or (at your option) any later version",
    ),
    (
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, either {version 3} of the License, or (at your option) any later version",
    ),
    ("lgpl", "{GNU Lesser General Public License}"),
    ("agpl", "{GNU Affero General Public License}"),
    ("gfdl", "{GNU Free Documentation License}"),
    ("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    ("mit", "Released under the {MIT License}"),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "{without restriction}",
    ),
    (
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    (
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    (
        "unlicense",
        "This is free and {unencumbered software} released into the {public domain}",
    ),
)
