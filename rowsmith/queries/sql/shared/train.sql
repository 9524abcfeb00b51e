SELECT * FROM (${parsed}) WHERE dataset = 'train'
