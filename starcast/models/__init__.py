"""Rating prediction models, with evaluation, tuning and recommendation generation."""
