"""Views, reports and batch jobs that are composed from the operators."""
