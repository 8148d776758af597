"""A synthetic IMDb dump, small enough to verify by hand. ``|`` represents a tab."""

from __future__ import annotations

import gzip
from pathlib import Path

FILES = {
    "name.basics.tsv": r"""
nconst|primaryName|birthYear|deathYear|primaryProfession|knownForTitles
nm0000001|Ada Vale|1950|\N|director|tt0000001
nm0000002|Bo Reyes|1940|2020|writer,director|tt0000001,tt0000002
nm0000003|Ada Vale|\N|\N|director|\N
nm0000004|\N|\N|\N|\N|\N
nm0000005|Zoë Park|1975|\N|actress|tt0000001
nm0000006|NA|1970|\N|producer|\N
nm0000007|Cy Late|c. 1900|\N|actor|\N
""",
    "title.basics.tsv": r"""
tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres
tt0000001|movie|Salt Road|Salt Road|0|1999|\N|101|Drama,Romance
tt0000002|tvSeries|Summer|L'Été|0|2001|2004|30|Comedy,Drama,Romance
tt0000003|tvEpisode|"Open Quote|"Open Quote|0|2019|\N|\N|Reality-TV
tt0000004|short|No Genre|\N|0|\N|\N|5|\N
tt0000005|video|After Dark|After Dark|1|2005|\N|80|Adult
""",
    "title.ratings.tsv": r"""
tconst|averageRating|numVotes
tt0000001|7.5|1200
tt0000002|10.0|5
tt0000004|0.0|0
tt0000005|5.1|9
""",
    "title.crew.tsv": r"""
tconst|directors|writers
tt0000001|nm0000001,nm0000002|nm0000002
tt0000002|nm0000001,nm0000003,nm0000004|\N
tt0000003|\N|nm0000099
tt0000005|nm0000002|\N
tt0000099|nm0000001|\N
""",
    "title.principals.tsv.gz": r"""
tconst|ordering|nconst|category|job|characters
tt0000001|1|nm0000005|actress|\N|["Mara"]
tt0000001|2|nm0000005|actress|\N|["Twin"]
tt0000001|3|nm0000001|director|\N|\N
tt0000001|4|nm0000006|producer|producer|\N
tt0000002|1|nm0000002|writer|story|\N
tt0000002|2|nm0000006|self|\N|\N
tt0000003|1|nm0000002|director|\N|\N
tt0000005|1|nm0000003|actor|\N|\N
""",
}


def write_small_dump(output_dir: Path) -> str:
    for name, table in FILES.items():
        content = table.lstrip().replace("|", "\t").encode()
        (output_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(output_dir)
