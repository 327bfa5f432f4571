"""End-to-end jobs that read inputs, quarantine invalid records and write results to output folders."""
