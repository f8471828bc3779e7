"""Plans: whole jobs that read a data folder, run the operators and write the store."""
