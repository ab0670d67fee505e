"""Column names and code lists of the incident-report data set.

Operators take these as arguments; only the jobs in ``faultline.plans`` bind
them, so the same operators serve any table of coded text records.
"""

from __future__ import annotations

# Column holding the report number, used to de-duplicate records.
REPORT_NUMBER = "c5"
# Column holding the primary cause code: the classification target.
CAUSE_CODE = "c78"
# Columns holding further cause codes of the record.
SECONDARY_CODES = ("c80", "c86")
# Column holding the narrative: the text the classifier reads.
NARRATIVE = "c119"
# Source file and position within it; together they give the input order.
SOURCE_FILE = "src_file"
SOURCE_ROW = "src_row"
LINE_ID = "line_id"
ROW_ORD = "row_ord"

# All columns of a raw record, in table order.
RECORD_COLUMNS = (
    "c5", "c8", "c40", "c60", "c77", "c78", "c79", "c80", "c81", "c85", "c86", "c87",
    "c89", "c91", "c93", "c95", "c97", "c99", "c101", "c103", "c105", "c107", "c109",
    "c119", "c131", "c133", "c135", "c137", "c146", "c148", "c150", "c154", "c161",
    "c163", "c183", "c191",
)

# The four label columns and 29 text columns of the maintenance extract.
LABEL_COLUMNS = ("c78", "c80", "c86", "c5")
TEXT_COLUMNS = (
    "c119", "c77", "c79", "c81", "c85", "c87", "c89", "c91", "c93", "c95", "c97",
    "c99", "c101", "c103", "c105", "c107", "c109", "c131", "c133", "c135", "c137",
    "c146", "c148", "c150", "c154", "c161", "c163", "c183", "c191",
)
EXTRACT_COLUMNS = LABEL_COLUMNS + TEXT_COLUMNS

# Cause codes that concern maintenance, the classes of the corpus.
MAINTENANCE_CODES = ("AF", "DE", "AI", "AP", "AU", "EQ", "II", "ME")

# Default sentinel that fills missing text and labels before the text filter.
FILL_SENTINEL = "Null"

# Split parameters: ten independent draws, a fifth held out at each level.
N_FOLDS = 10
TEST_FRACTION = 0.2
VAL_FRACTION = 0.2
SEED = 0

# Training parameters of the classifier jobs.
LEARNING_RATE = 5e-05
BATCH_SIZE = 8
EPOCHS = 2
WEIGHT_DECAY = 0.01
# Learning rate, batch size and epochs of the settings compared by default.
COMPARED_SETTINGS = ((5e-05, 8, 2), (5e-05, 32, 2), (0.001, 8, 2), (0.001, 8, 3))
TRAIN_FOLD = 5
EXPERIMENT_FOLD = 9
MAX_LENGTH = 512

# Codes of the classes scored in the stored checkpoint scores, by class id.
SCORED_CODES = ("AF", "AI", "AU", "DE", "EQ", "II", "ME")
SCORED_CLASSES = len(SCORED_CODES)


def is_record_column(name: str) -> bool:
    """True for the coded source columns ``c<number>``."""
    return len(name) > 1 and name[0] == "c" and name[1:].isdigit()
