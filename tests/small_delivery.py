"""Synthetic CSV input files, small enough to compute the expected reports by hand."""

from pathlib import Path

AIRLINES = """\
carrier_code,airline,country
AA,Alpha Air,United States
A2,Alpha Air,United States
BB,Beta Air,United States
CC,Gamma Air,United States
DD,Maple Air,Canada
EE,Lower Air,united states
FF,"Comma, Inc.",United States
GG,Short Air
"""
AIRCRAFT = """\
tail_number,c1,manufacturer,c3,model,c5,c6,c7,c8
N1,,ACME,,M1,,,,
N2,,ACME,,M2,,,,
N3,,ACME,,M3,,,,
N4,,ACME,,M4,,,,
N5,,ACME,,M5,,,,
N6,,ACME,,M6
N7
N8,,,,,,,,
"""
# Synthetic test data, including the malformed dates, times and lines.
FLIGHTS = """\
c0,carrier_code,c2,flight_date,origin,c5,tail_number,c7,c8,c9,c10,c11
1,AA,,2007-01-01,ATL,,N1,10:00:00,12:00:00,10:10:00,12:20:00,x
2,AA,,2007-01-02,ATL,,N1,10:00:00,12:00:00,09:55:00,11:55:00,x
3,A2,,2007-01-03,ATL,,N1,10:00:00,12:00:00,10:00:00,12:00:01,x
4,AA,,2007-01-04,ATL,,N2,10:00:00,12:00:00,10:05:00,,x
5,AA,,2007-01-05,ORD,,N2,10:00:00,12:00:00,,,x
6,AA,,2006-01-01,ORD,,N3,10:00:00,12:00:00,11:00:00,13:00:00,x
7,AA,,2006-01-02,ORD,,N4,10:00:00,12:00:00,11:00:00,13:00:00,x
8,AA,,2007/01/03,ORD,,N5,10:00:00,12:00:00,11:00:00,13:00:00,x
9,AA,,,ORD,,N6,10:00:00,12:00:00,11:00:00,13:00:00,x
10,BB,,2007-02-01,ORD,,N1,23:50:00,01:50:00,00:10:00,02:10:00,x
11,BB,,2007-02-02,ORD,,N8,22:00:00,23:50:00,22:00:00,24:00:00,x
12,BB,,2007-99-99,ORD,,,7:5:0,09:00:00,07:05:00,09:00:01,x
13,CC,,2007-03-01,DEN,,N7,08:00:00,09:00:00,08:00:00,09:00:00
14,DD,,2007-03-02,DEN,,N1,bad,bad,08:00:00,09:00:00,x,extra
15,EE,,2007-03-03,LAX,,N1,08:00:00,09:00:00,08:00:00,09:00:00,x
16,FF,,2007-03-04,LAX,,N1,08:00:00,09:00:00,08:00:00,09:00:00,x
17,ZZ,,2007-03-05,SFO,,N1,08:00:00,09:00:00,08:00:00,09:00:00,x
18,BB,,2007-03-06,SFO,,N1
19,BB
"""


def write_input_files(folder: Path, flights_csv: str = FLIGHTS) -> tuple[str, str, str]:
    """Write the input CSV files and return the size label, input prefix and output prefix."""
    (folder / "in_ontimeperformance_flights_tiny.csv").write_text(flights_csv)
    (folder / "in_ontimeperformance_airlines.csv").write_text(AIRLINES)
    (folder / "in_ontimeperformance_aircrafts.csv").write_text(AIRCRAFT)
    return "tiny", f"{folder}/in_", f"{folder}/"
