SELECT * FROM ${logistic_probabilities}
