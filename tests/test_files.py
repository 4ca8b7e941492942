"""Reading landed headline files and funding CSV exports from storage."""

from __future__ import annotations

import json
import os

from venturelens.operators.funding_csv import load_funding_csv
from venturelens.sources.files import read_funding_csv


def test_funding_csv_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export.csv")
    # Made-up export lines for the test.
    with open(path, "w") as fh:
        fh.write("permalink,name,category_list,market,status,country_code,region,city,funding_rounds,"
                 "funding_total_usd,founded_at,founded_year,seed,round_a,round_b,round_c,round_d\n")
        fh.write('/o/acme, Acme ,|Software|, Software ,operating,usa,,,2," 1,000 ",2010-05-01,,0,0,0,0,0\n')
        fh.write('/o/beta,Beta,|Food|,Food,closed,GBR,,,1,$5,,2012.0,-,n/a,,,\n')
    typed = {r.name: r for r in load_funding_csv(read_funding_csv(spark, path)).collect()}
    assert (typed["Acme"].sector, typed["Acme"].country_code, typed["Acme"].funding_total_usd,
            typed["Acme"].founded_year) == ("Technology", "USA", 1000.0, 2010)
    assert (typed["Beta"].sector, typed["Beta"].funding_total_usd, typed["Beta"].founded_year,
            typed["Beta"].seed) == ("Consumer & Retail", 5.0, 2012, None)
