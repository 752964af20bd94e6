"""DataFrame operators: features, classifier, evaluation, summaries, alerts, synthesis."""
