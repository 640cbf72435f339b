"""A hand-traced set of invented conviction records and their expected tables.

Every person-level value here is made up for the tests.
"""

RECORD_COLUMNS = "source_file string, line_no long, jdc string, parish string, age string, charge string, conviction_date string"

# (jdc, parish, age, charge, conviction_date), one per line of one file
RECORDS = [
    ("41", "ORLEANS", "45 years", "RS 14:30.1 Second Degree Murder", "1/5/2001"),
    ("41", "ORLEANS", "38 years", "RS 14:64 - armed robbery, RS 14:27 Attempt/RS 14:30.1", "06/15/2010"),
    ("40", "st john the baptist", "Invalid date", "14:62 simple burglary", "3/1/2015"),
    ("42", "DESOTO", "61 years", "rs 40:967(A) possession w/ intent, schedule ii (cocaine),, RS 14:64", "12/31/1990"),
    ("15", "Vermillion", "29 years", "RS 14:27 RS 14:61.1 Attempt First Degree Robbery", "7/4/2020"),
    ("28", "LaSalle", "52 years", "RS 14:42 — Aggravated Rape", "2/30/1999"),
    ("1", "Caddo", "33 years", "", "5/5/2012"),
    ("41", "Orleans", "70 years", "habitual offender, RS 14:64 Robbery With Firearm, RS 99:1", "9/9/1985"),
    ("1", "", "1 year", "RS:40:968 schedule iii", "1/1/2022"),
    ("16", "St Mary", "45 years", 'RS 14:81 (27) ""sample label""', "8/20/2005"),
    ("16", "St. Mary", "50 years", "RS 14:64", "10/10/2000"),
]

POPULATION = [
    ("22031", "De Soto Parish", 26897),
    ("22059", "LaSalle Parish", 14804),
    ("22071", "Orleans Parish", 376035),
    ("22095", "St. John the Baptist Parish", 41342),
    ("22101", "St. Mary Parish", 48455),
    ("22113", "Vermilion Parish", 57031),
]

# (id, sentence_id, rs_flag, state_crime_id, charge_clean_full)
CHARGES = [
    (1, 1, 1, "RS 14:30.1", "Second Degree Murder"),
    (2, 1, 1, "RS 14:64", "Armed Robbery"),
    (2, 2, 2, "RS 14:27", "Attempt"),
    (2, 2, 3, "RS 14:30.1", "Second Degree Murder"),
    (3, 1, 1, "RS 14:62", "Simple Burglary"),
    (4, 1, 1, "RS 40:967(A)", "Possession W, Intent, Schedule II (Cocaine)"),
    (4, 4, 2, "RS 14:64", "Robbery With Firearm"),
    (5, 1, 1, "RS 14:27", "Attempt"),
    (5, 2, 2, "RS 14:61.1", "First Degree Robbery"),
    (6, 1, 1, "RS 14:42", "Aggravated Rape"),
    (8, 1, 0, None, "Habitual Offender"),
    (8, 2, 1, "RS 14:64", "Robbery With Firearm"),
    (8, 3, 2, "RS 99:1", "NA"),
    (9, 1, 1, "RS40:968", "Schedule IIi"),
    (10, 1, 1, "RS 14:81(27)", "Sample Label"),
    (11, 1, 1, "RS 14:64", "Robbery With Firearm"),
]

# (id, state_crime_id, charge_clean_full) after the people roll-up
PEOPLE = [
    (1, "RS 14:30.1", "Second Degree Murder"),
    (2, "RS 14:64 / RS 14:27; RS 14:30.1", "Armed Robbery / Attempt; Second Degree Murder"),
    (3, "RS 14:62", "Simple Burglary"),
    (4, "RS 40:967(A) / RS 14:64", "Possession W, Intent, Schedule II (Cocaine) / Robbery With Firearm"),
    (5, "RS 14:27 / RS 14:61.1", "Attempt / First Degree Robbery"),
    (6, "RS 14:42", "Aggravated Rape"),
    (8, "NA / RS 99:1 / RS 14:64", "Habitual Offender / NA / Robbery With Firearm"),
    (9, "RS40:968", "Schedule IIi"),
    (10, "RS 14:81(27)", "Sample Label"),
    (11, "RS 14:64", "Robbery With Firearm"),
]


def raw_records(spark):
    rows = [("f.csv", i + 2, *r) for i, r in enumerate(RECORDS)]
    return spark.createDataFrame(rows, RECORD_COLUMNS)


def population(spark):
    return spark.createDataFrame(POPULATION, "geoid string, parish string, estimate long")
