"""Pipeline stages: jobs that read the lake, apply operators and write the results in a safe order.

Each stage selects its work from the stored file states and updates those states last, so a stage
that is interrupted at any point can safely be rerun.
"""
