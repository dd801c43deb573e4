"""Constants for table mappings, task logs and target folders."""

# Task start types.
START = "start-replication"
RELOAD = "reload-target"
RESUME = "resume-processing"
START_TYPES = (START, RELOAD, RESUME)

# Substring of the stop reason when a run stopped because its full load completed.
FINISHED_STOP_REASON = "FULL_LOAD_ONLY_FINISHED"

# A task in one of these statuses must be stopped before it can be modified or deleted.
ACTIVE_STATUSES = ("running", "starting")

# Table load states within a run.
TABLE_STATES = ("loaded", "loading", "queued", "errored")

# The only supported mapping rule type, and its actions.
SELECTION = "selection"
INCLUDE = "include"
EXCLUDE = "exclude"

# Base folder for all loads in a bucket, and the empty marker file that creates it.
BASE_FOLDER = "landing"
MARKER_FILE = "empty.txt"
