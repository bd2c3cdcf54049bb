"""Fixed settings of the two clustering jobs, used as default arguments."""

from __future__ import annotations

# Reference day for date features: ages are whole days before this date.
AS_OF_DATE = "2016-12-25"

# The six user attributes a feature mask chooses from, in mask bit order.
USER_MASK_ATTRIBUTES = (
    "Reputation",
    "CreationDate",
    "LastAccessDate",
    "Views",
    "UpVotes",
    "DownVotes",
)

# Mask positions holding dates rather than numbers.
USER_DATE_ATTRIBUTES = frozenset({"CreationDate", "LastAccessDate"})

# User attributes the users job reads: the key, then the mask attributes.
USER_FIELDS = ("AccountId",) + USER_MASK_ATTRIBUTES

# Post attributes the posts job reads.
POST_FIELDS = ("OwnerUserId", "PostTypeId", "Tags")

# Post type of a question.
QUESTION_TYPE = "1"

# Post type of an answer.
ANSWER_TYPE = "2"

# Tag vocabulary of the asker profile, in vector order.
DEFAULT_TAG_VOCAB = ("scala", "java", "php")

# Runs of the users job: feature masks and cluster counts.
USERS_MASKS = ("100110", "100011")
USERS_KS = (3, 4, 5, 6)

# Run of the posts job: its mask only labels the output.
POSTS_MASK = "111"
POSTS_KS = (3,)

# k-means stop rule: summed squared centroid movement below TOLERANCE, or MAX_ITER passes.
TOLERANCE = 1e-8
MAX_ITER = 300

# Seed of the reproducible centroid sampling.
SEED = 42

# Root element names that frame a dump file.
ROOT_TAGS = ("<users>", "</users>", "<posts>", "</posts>")

# A dump stored in fewer bytes than this is dealt over all cores before it is parsed.
SPREAD_BELOW_BYTES = 512 * 1024 * 1024

# Largest dimension table (vocabulary, run grid) collected to the driver.
MAX_SMALL_TABLE_ROWS = 10_000


def mask_attributes(mask: str) -> list[str]:
    """Attribute names chosen by a six-character 0/1 mask, in mask order."""
    if len(mask) != len(USER_MASK_ATTRIBUTES) or set(mask) - {"0", "1"}:
        raise ValueError(f"mask must be {len(USER_MASK_ATTRIBUTES)} characters of 0 and 1: {mask!r}")
    chosen = [a for bit, a in zip(mask, USER_MASK_ATTRIBUTES) if bit == "1"]
    if not chosen:
        raise ValueError(f"mask {mask!r} selects no attribute")
    return chosen
