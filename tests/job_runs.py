"""Support for running jobs concurrently, since a single job on tiny tables leaves most cores idle."""

from matchlake.jobs import discover_jobs
from matchlake.plans import loads

JOBS = discover_jobs()
