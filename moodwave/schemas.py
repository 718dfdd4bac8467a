"""Column groups, enumerations and lookup tables of the data model.

These are domain values: the order of each list matters (it decides
tie-breaks and vector positions) and several must equal what the
upstream feeds and stored tables use.
"""

from __future__ import annotations

# The 30 audio features in stored order (vector position 0 = tempo).
FEATURES = [
    "tempo", "energy", "danceability", "valence", "acousticness",
    "instrumentalness", "liveness", "loudness", "speechiness", "key",
    "mode", "time_signature", "mfcc_1", "mfcc_2", "mfcc_5", "mfcc_13",
    "chroma_C", "chroma_C_sharp", "chroma_D", "chroma_D_sharp", "chroma_E",
    "chroma_F", "chroma_F_sharp", "chroma_G", "chroma_G_sharp", "chroma_A",
    "chroma_A_sharp", "chroma_B", "spectral_centroid", "harmonic_percussive_ratio",
]

# The seven emotions of the news classifier, in label order (first wins ties).
EMOTIONS = ["fear", "anger", "joy", "sadness", "surprise", "disgust", "neutral"]
SCORES = [f"{e}_score" for e in EMOTIONS]
EMOTION_MEANS = [f"avg_{e}" for e in EMOTIONS]
INDICES = ["anxiety_index", "tension_index", "positivity_index"]
# The ten weekly news signals: seven means plus three indices.
SIGNALS = EMOTION_MEANS + INDICES

# The five chart moods, in label order.
MOODS = ["euphoric", "melancholic", "aggressive", "peaceful", "groovy"]
SHARES = [f"{m}_pct" for m in MOODS]
# Moods whose shares decide the regional dominant mood by z-score.
ZSCORE_MOODS = ["euphoric", "melancholic", "aggressive"]
AUDIO_MEANS = ["avg_valence", "avg_energy", "avg_danceability", "avg_tempo"]

PERIODS = ["today", "weekly", "monthly"]

# Topic keyword lexicon for headline tagging: topics in priority order, each
# with its keywords.  A keyword matches as a substring of the lower-cased title.
TOPIC_KEYWORDS = [
    ("conflict", ["war", "attack", "shooting", "bomb", "conflict", "violence", "terror", "guerra", "conflicto"]),
    ("economy", ["inflation", "recession", "unemployment", "economy", "market", "crisis", "economica"]),
    ("politics", ["election", "president", "congress", "government", "vote", "senate", "elecciones", "gobierno"]),
    ("disaster", ["earthquake", "hurricane", "flood", "wildfire", "tornado", "tsunami", "desastre"]),
    ("mental_health", ["anxiety", "depression", "suicide", "mental health", "stress", "grief", "loneliness"]),
    ("celebration", ["celebration", "festival", "holiday", "victory", "award", "wedding", "fiesta"]),
    ("health", ["covid", "pandemic", "vaccine", "cancer", "disease", "outbreak", "hospital"]),
    ("technology", ["ai", "artificial intelligence", "tech", "software", "cyber", "robot"]),
    ("sports", ["championship", "world cup", "olympics", "tournament", "final", "gold medal"]),
    ("crime", ["murder", "arrest", "prison", "drug", "trafficking", "corruption", "crimen"]),
    ("travel", ["travel", "tourism", "flight", "visa", "border", "airport"]),
]
DEFAULT_TOPIC = "general"

# Chart name to listening region; charts not listed belong to DEFAULT_REGION.
CHART_REGIONS = {
    "Hot 100": "north_america",
    "Pop Songs": "north_america",
    "Dance Club Play": "north_america",
    "Rhythmic 40": "north_america",
    "Hot Latin Songs": "latin_america",
    "Latin": "latin_america",
    "Latin Pop Airplay": "latin_america",
    "Regional Mexican Airplay": "latin_america",
    "Tropical Airplay": "latin_america",
    "Global 200": "global",
    "Billboard Global 200": "global",
}
DEFAULT_REGION = "global"

# Null fills for audio features when staging (feature -> default); every
# feature not listed defaults to 0.5.
FEATURE_DEFAULTS = {
    "tempo": 120.0, "loudness": -10.0, "speechiness": 0.1,
    "spectral_centroid": 2000.0, "harmonic_percussive_ratio": 1.0,
    "mode": 1.0, "time_signature": 4.0, "key": 0.0, "instrumentalness": 0.0,
    "mfcc_1": 0.0, "mfcc_2": 0.0, "mfcc_5": 0.0, "mfcc_13": 0.0,
}
INTEGER_FEATURES = ["key", "mode", "time_signature"]

# Calendar inputs of the forecaster.
CALENDAR_FEATURES = [
    "month_sin", "month_cos", "week_of_yr_sin", "week_of_yr_cos",
    "season", "is_holiday_season", "is_summer", "is_new_year_period",
]
# Inputs of the next-week mood forecaster: signals, shares, calendar.
FORECAST_FEATURES = SIGNALS + SHARES + CALENDAR_FEATURES
