"""Wording by which licences are known.

The passages are the licences' own, as published; punctuation and case don't matter.
"""

#: Phrases that must stand word for word: label and phrase.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: Per label, passages of which a few words may differ, each with a key phrase that must stand word for word.
PASSAGES = {
    "agpl": {
        "GNU Affero General Public License": "Affero General Public License",
    },
    "apache-2.0": {
        "Licensed under the Apache License, Version 2.0": "Apache License",
        "you may not use this file except in compliance with the License": "in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an"
        " \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied": "software distributed under the License",
    },
    "boost": {
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying"
        " documentation covered by this license": "any person or organization",
    },
    "bsd": {
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "source and binary forms",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer":
            "this list of conditions",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission": "endorse or promote products",
    },
    "cc-by-nc": {
        "Creative Commons Attribution-NonCommercial": "Attribution-NonCommercial",
    },
    "cc-by-sa": {
        "Creative Commons Attribution-ShareAlike": "Attribution-ShareAlike",
    },
    "epl": {
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License": "Eclipse Public License",
    },
    "gpl": {
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software"
        " Foundation": "General Public License",
    },
    "isc": {
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted":
            "with or without fee",
    },
    "lgpl": {
        "GNU Lesser General Public License": "Lesser General Public License",
    },
    "mit": {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "Permission is hereby granted",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software":
            "this permission notice",
    },
    "mpl-2.0": {
        "This Source Code Form is subject to the terms of the Mozilla Public License": "Mozilla Public License",
    },
    "unlicense": {
        "This is free and unencumbered software released into the public domain": "unencumbered software",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software": "Anyone is free to copy",
    },
    "zlib": {
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any"
        " damages arising from the use of this software": "will the authors be held liable",
    },
}
