"""Prepare labelled images and train, fine-tune and evaluate convolutional classifiers on Spark DataFrames."""
