"""The project classifier: encoding, training, scoring, validation and the model store.

One-hot encoding entire titles and attendee lists produces roughly as many features as training examples.
Vocabularies and weights therefore stay in DataFrames, and only the label list is collected to the driver.
"""
