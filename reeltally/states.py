"""Status and outcome values stored in the tables."""

# Outcomes of a single request to the metadata service.
SUCCEEDED = "succeeded"
NOT_FOUND = "not_found"
NEEDS_REVIEW = "needs_review"
RETRY_PENDING = "retry_pending"
QUOTA_EXCEEDED = "quota_exceeded"
CONFIGURATION_ERROR = "configuration_error"
FATAL_OUTCOMES = (QUOTA_EXCEEDED, CONFIGURATION_ERROR)

# Lookup queue statuses. A movie's status can also be its last lookup's outcome, if not fatal.
PENDING = "pending"
IN_PROGRESS = "in_progress"
WAITING_STATUSES = (PENDING, RETRY_PENDING)

# Batch statuses, in lifecycle order.
CREATING = "creating"
READY = "ready"
LOADING = "loading"
LOADED = "loaded"

# Run statuses, in addition to SUCCEEDED.
RUNNING = "running"
PARTIAL = "partial"
FAILED = "failed"
