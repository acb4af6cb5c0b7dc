-- The portal's four broad causes.
FROM (VALUES ('WHO_I', 'Communicable, maternal, perinatal and nutritional conditions',
              'communicable_maternal_perinatal_and_nutritional_conditions'),
             ('WHO_II', 'Noncommunicable diseases', 'noncommunicable_diseases'),
             ('WHO_III', 'Injuries', 'injuries'),
             ('WHO_IV', 'Ill-defined diseases', 'ill_defined_diseases')
) AS causes(broad_code, broad_name, icd10_group)
