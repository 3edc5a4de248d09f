"""Published 2025 metrics for Brazil's 27 states and their reference clustering results."""

# By state code: admissions per bed, average stay, public beds per 1,000, intensive-care share.
FEATURES = {
    11: (30.86313, 4.92608, 2.58636, 9.91283),
    12: (37.11069, 4.72658, 1.87628, 13.26336),
    13: (41.81321, 4.59520, 1.46363, 13.11015),
    14: (24.12312, 7.16692, 1.96791, 10.15706),
    15: (44.40671, 4.30569, 1.49311, 11.99057),
    16: (37.05255, 4.66380, 1.93662, 10.30251),
    17: (36.10985, 5.08804, 1.89888, 10.06388),
    21: (35.21056, 4.98370, 2.06174, 9.01766),
    22: (33.67915, 4.98597, 1.96065, 7.66912),
    23: (33.77304, 5.73083, 1.91010, 10.34911),
    24: (32.66754, 4.66309, 1.99740, 9.95798),
    25: (30.54760, 5.30269, 2.02899, 11.36337),
    26: (37.22307, 4.99712, 1.88970, 9.79284),
    27: (29.09611, 5.75257, 1.89554, 12.06066),
    28: (40.22751, 5.47075, 1.34381, 14.92718),
    29: (35.03060, 4.68886, 1.84893, 9.04032),
    31: (47.35511, 4.68527, 1.57787, 13.20281),
    32: (45.21069, 4.77222, 1.72139, 15.79880),
    33: (37.75204, 5.89928, 1.42439, 14.80790),
    35: (46.13605, 5.00856, 1.38767, 14.68287),
    41: (50.17570, 4.00272, 1.84587, 12.33921),
    42: (51.52711, 4.06582, 1.63794, 13.04018),
    43: (37.56403, 5.76690, 2.04705, 12.42295),
    50: (46.49986, 4.58059, 1.57043, 12.73338),
    51: (39.08989, 4.47746, 1.74350, 10.72389),
    52: (34.64474, 4.47063, 1.81921, 10.30161),
    53: (44.49445, 5.72264, 1.86526, 12.30471),
}
SILHOUETTES = {2: 0.399, 3: 0.347}
PROFILE_SIZES = (12, 5, 10)
