"""``python -m contrail <job> <paths...>``: run one file-to-file job (see contrail.plans.jobs)."""

from contrail.plans.jobs import main

main()
