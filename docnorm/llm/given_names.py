"""Frequent given names by script and gender.

A name stands in one list only.  Names that are more often other words, such as Will, May,
Per, Virginia or Georgia, are left out.
"""

GIVEN_NAMES = {
    ("latin", "m"): (
        "James John Robert Michael William David Richard Thomas Charles Daniel Pierre Hans Carlos Jürgen Joseph "
        "Christopher Matthew Anthony Mark Donald Steven Stephen Paul Andrew Joshua Kenneth Kevin Brian George Timothy "
        "Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Larry Justin Scott Brandon Benjamin Samuel "
        "Gregory Alexander Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Zachary Douglas "
        "Peter Kyle Noah Ethan Jeremy Walter Keith Roger Terry Sean Gerald Carl Harold Dylan Arthur Lawrence Jesse "
        "Bryan Billy Bruce Gabriel Joe Logan Alan Juan Albert Willie Elijah Wayne Randy Vincent Mason Roy Ralph Bobby "
        "Russell Bradley Philip Phillip Eugene Liam Oliver Lucas Theodore Levi Sebastian Mateo Owen Leo Isaac Caleb "
        "Luke Julian Ezra Connor Eli Ian Cameron Evan Colin Craig Derek Duncan Edgar Edwin Elliot Elliott Ernest Felix "
        "Fred Frederick Geoffrey Gilbert Glenn Gordon Graham Harry Harvey Herbert Herman Howard Hugh Hugo Ivan Jake "
        "Jared Jay Jeff Jim Jimmy Joel Johnny Karl Ken Kurt Lance Lee Leon Leonard Lewis Lloyd Louis Malcolm Marcus "
        "Mario Martin Marvin Maurice Max Melvin Micah Miguel Mike Milton Mitchell Neil Nick Nigel Norman Oscar Pedro "
        "Perry Phil Rafael Randall Ray Reginald Rick Rob Rodney Roland Ron Ross Rupert Sam Seth Shane Shaun Shawn "
        "Sidney Simon Spencer Stanley Steve Stuart Ted Theo Tim Toby Todd Tom Tony Trevor Troy Vernon Victor Warren "
        "Wesley Xavier Alex Alfred Alistair Allan Allen Alvin Andy Angus Barry Ben Bernard Bill Bob Brad Brett Calvin "
        "Cecil Chad Chris Clarence Clifford Clive Clyde Corey Curtis Damian Damien Dan Darren Darryl Dave Dean Desmond "
        "Dominic Dustin Dwight Earl Eddie Finn Fergus Callum Declan Cormac Niall Rory Brendan Kieran Gareth Rhys "
        "Tariq Jean Michel André Philippe Alain Jacques François Christophe Olivier Laurent Nicolas Thierry Stéphane "
        "Frédéric Pascal Sébastien Julien Antoine Guillaume Alexandre Maxime Mathieu Matthieu Étienne Émile Gérard "
        "Hervé Yves Luc Marcel René Rémi Benoît Cédric Fabrice Gilles Guy Henri Jérôme Loïc Lucien Ludovic Marc Raphaël "
        "Thibault Théo Yannick Baptiste Clément Enzo Gaston Gustave Léon Noël Raoul Klaus Wolfgang Günter Günther "
        "Helmut Gerhard Dieter Horst Manfred Uwe Stefan Andreas Matthias Markus Bernd Ralf Jörg Torsten Thorsten Heinz "
        "Heinrich Friedrich Fritz Otto Werner Ulrich Rainer Reinhard Rolf Rudolf Siegfried Sven Tobias Volker Walther "
        "Wilhelm Winfried Lukas Jonas Maximilian Moritz Niklas Florian Fabian Dirk Detlef Ernst Georg Gottfried Gregor "
        "Hartmut Holger Ingo Jens Joachim Jochen Johann Johannes Kai Konrad Lars Lothar Ludwig Norbert Olaf Philipp "
        "Sebastien Steffen Timo Antonio Manuel Francisco Javier José Jesús Luis Ángel Alejandro Fernando Sergio "
        "Pablo Jorge Alberto Diego Álvaro Adrián Raúl Enrique Ramón Vicente Rubén Joaquín Andrés Santiago Eduardo "
        "Víctor Roberto Jaime Ignacio Salvador Ricardo Emilio Julio Julián Tomás Agustín Martín Iván Óscar César "
        "Gonzalo Rodrigo Esteban Felipe Gustavo Guillermo Héctor Hernán Leonardo Lorenzo Mauricio Nicolás Octavio "
        "Orlando Ernesto Alfonso Alfredo Arturo Armando Rogelio Giuseppe Giovanni Luigi Marco Francesco Angelo Vincenzo "
        "Pietro Salvatore Franco Paolo Michele Stefano Alessandro Andrea Matteo Luca Davide Simone Federico Riccardo "
        "Gianluca Massimo Claudio Giorgio Bruno Domenico Fabio Filippo Giacomo Maurizio Nicola Umberto Daniele Dario "
        "Edoardo Gennaro João Paulo Luiz Marcos Rui Tiago Gonçalo Duarte Nuno Vasco Thiago Caio Henrique Joaquim Jan "
        "Piet Kees Willem Hendrik Pieter Johan Joost Maarten Ruud Sander Bram Daan Sem Thijs Jeroen Bas Lennart Anders "
        "Björn Erik Gustaf Gunnar Håkan Henrik Ingvar Jesper Karsten Kjell Knut Lasse Magnus Mats Mikael Mikkel Morten "
        "Nils Niels Ola Ole Olof Rasmus Søren Sigurd Stig Torbjörn Ulf Åke Øystein Mikko Juha Matti Antti Jari "
        "Pekka Piotr Krzysztof Andrzej Tomasz Paweł Marcin Michał Grzegorz Jerzy Tadeusz Łukasz Zbigniew Ryszard "
        "Dariusz Mariusz Wojciech Jakub Kamil Mateusz Rafał Maciej Stanisław Sławomir Jarosław Jiří Petr Pavel Jaroslav "
        "Milan Miroslav František Tomáš Zdeněk Václav Lukáš Ondřej Vojtěch László István Zoltán Sándor Ferenc Attila "
        "Gábor Tamás Péter Balázs Gheorghe Vasile Mihai Andrei Radu Bogdan Cristian Florin Marius Sorin Dragan "
        "Zoran Goran Nikola Marko Luka Stjepan Tomislav Vladimir Dmitry Dmitri Sergei Sergey Alexei Alexey Nikolai "
        "Mikhail Igor Oleg Boris Yuri Anton Maxim Konstantin Viktor Andriy Oleksandr Volodymyr Mykola Taras Mohammed "
        "Muhammad Mohamed Mohammad Ahmed Ahmad Ali Omar Hassan Hussein Ibrahim Yusuf Youssef Khalid Abdullah Mustafa "
        "Mahmoud Karim Rashid Samir Tarek Bilal Hamza Imran Faisal Salman Usman Mehmet Murat Emre Hakan Hüseyin Hasan "
        "İbrahim Osman Orhan Serkan Burak Cem Kemal Reza Hamid Amir Arash Farhad Javad Saeed Raj Rahul Amit Sanjay "
        "Vijay Anil Sunil Rajesh Suresh Ramesh Mahesh Rakesh Arjun Rohan Rohit Vikram Ravi Ashok Deepak Manoj Arun Ajay "
        "Krishna Nikhil Aditya Karthik Pradeep Prakash Sandeep Venkatesh Hiroshi Takashi Kenji Akira Kazuo Satoshi "
        "Takeshi Yuki Haruto Daisuke Kenta Makoto Shigeru Minh Duc Hung Tuan Wei Jun Ming Hao Jian Kofi Kwame Chinedu "
        "Emeka Olufemi Tunde Babatunde Sipho Thabo Juma Kamau"
    ),
    ("latin", "f"): (
        "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Claire Greta Lucía Sophie Emily Lisa "
        "Nancy Betty Sandra Margaret Ashley Kimberly Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca "
        "Sharon Laura Cynthia Dorothy Amy Kathleen Angela Shirley Emma Brenda Pamela Nicole Anna Samantha Katherine "
        "Christine Debra Rachel Carolyn Janet Maria Olivia Heather Helen Catherine Diane Julie Victoria Joyce Lauren "
        "Kelly Christina Ruth Joan Evelyn Judith Hannah Cheryl Megan Jacqueline Martha Teresa Gloria Sara Janice Ann "
        "Anne Annie Kathryn Abigail Sophia Frances Alice Judy Isabella Julia Denise Amber Doris Marilyn Danielle "
        "Beverly Charlotte Natalie Theresa Diana Brittany Kayla Alexis Lori Ava Mia Amelia Evie Ella Chloe Zoe Lily "
        "Lucy Eleanor Ellen Elaine Eileen Edith Edna Eva Esther Erin Erica Erika Emilia Eliza Elisa Elena Elsie Fiona "
        "Florence Gail Gemma Geraldine Gillian Gina Gladys Glenda Grace Gwen Gwendolyn Harriet Hazel Heidi Hilary Holly "
        "Ida Imogen Irene Iris Isabel Isabelle Isla Jackie Jane Janine Jasmine Jeanette Jeanne Jenna Jenny Jessie Jill "
        "Jo Joanna Joanne Jocelyn Jodie Josephine Juliet Kara Kate Katie Kathy Katrina Kay Kerry Kim Kirsten Kristen "
        "Kristin Kristina Layla Leah Leslie Lesley Lillian Lindsay Lindsey Lois Loretta Lorraine Louise Lucille Lydia "
        "Lynn Mabel Mackenzie Maggie Mandy Marcia Margot Marian Marianne Marie Marion Marjorie Marlene Matilda Maureen "
        "Maxine Meghan Melanie Mildred Millie Minnie Miranda Miriam Moira Molly Monica Monique Muriel Nadia Naomi "
        "Natasha Nellie Nina Nora Norma Paige Pam Paula Pauline Peggy Penelope Penny Philippa Phoebe Phyllis Poppy "
        "Priscilla Rhonda Rita Roberta Robin Rosa Rose Rosemary Roxanne Sabrina Sally Shannon Sheila Shelley Sherry "
        "Sonia Stacey Stacy Stella Sue Susannah Suzanne Sylvia Tammy Tanya Tara Tiffany Tina Tracey Tracy Valerie "
        "Vanessa Vera Veronica Vicky Vivian Wanda Wendy Yvonne Siobhan Niamh Aoife Ciara Sinead Bronwyn Carys Alison "
        "Allison Agnes Audrey Beatrice Becky Bella Bernadette Bernice Bertha Bessie Beth Bethany Bonnie Bridget Camille "
        "Candace Carla Carmen Caroline Carrie Cassandra Cecilia Celia Cindy Clara Claudia Colleen Connie Constance Cora "
        "Courtney Daisy Daphne Dawn Debbie Nathalie Sylvie Françoise Monika Martine Véronique Valérie Céline Aurélie "
        "Émilie Élodie Élise Hélène Chantal Brigitte Dominique Corinne Delphine Sandrine Stéphanie Virginie Amélie "
        "Anaïs Léa Manon Mathilde Margaux Juliette Jeannine Geneviève Thérèse Solange Odette Colette Yvette Zoé Chloé "
        "Inès Lucie Noémie Océane Agathe Ursula Petra Sabine Renate Helga Karin Brigitta Ingrid Erna Gisela Susanne "
        "Gabriele Birgit Heike Silke Anja Katrin Kathrin Anke Antje Astrid Bärbel Christa Cornelia Dagmar Doreen Elke "
        "Elfriede Franziska Friederike Gerda Gertrud Gudrun Hannelore Hedwig Heidrun Hildegard Ilse Inge Ingeborg "
        "Irmgard Jutta Katharina Kerstin Lena Leonie Lieselotte Magdalena Maren Margarete Marlies Martina Mathilda "
        "Nadine Regina Rosemarie Sigrid Silvia Svenja Tanja Ulrike Ute Waltraud Johanna Lina Lara Luisa Annika Antonia "
        "Carmela Josefa Dolores Pilar Cristina Marta Ángela Francisca Antonina Rosario Concepción Raquel "
        "Beatriz Rocío Inmaculada Montserrat Inés Irina Sofía Alba Alicia Ana Belén Blanca Camila Carolina Catalina "
        "Consuelo Daniela Esperanza Fernanda Gabriela Guadalupe Jimena Juana Leticia Lorena Lourdes Luz Manuela "
        "Margarita Mariana Marisol Mónica Natalia Noelia Nuria Paloma Paola Renata Valentina Verónica Ximena Yolanda "
        "Giulia Francesca Chiara Alessia Giorgia Elisabetta Federica Ilaria Valeria Simona Antonella Giovanna "
        "Giuseppina Lucia Caterina Donatella Ornella Bianca Ginevra Benedetta Fátima Joana Inês Letícia Larissa Thaís "
        "Juliana Adriana Luana Anneke Marijke Sanne Femke Lotte Fleur Saskia Wilma Birgitta Kristine Maja Freja Solveig "
        "Sigrún Linnea Ebba Elin Elsa Frida Gunilla Hanna Karolina Malin Pernilla Signe Tuula Aino Päivi Riitta Sari "
        "Agnieszka Małgorzata Katarzyna Ewa Krystyna Elżbieta Zofia Jadwiga Danuta Halina Irena Aleksandra Justyna "
        "Beata Dorota Grażyna Iwona Jolanta Kinga Zuzanna Jana Hana Lenka Kateřina Věra Alena Zuzana Markéta Ildikó "
        "Katalin Erzsébet Zsuzsanna Ágnes Ioana Mihaela Raluca Ivana Jelena Milica Snežana Vesna Ljiljana Olga Tatiana "
        "Svetlana Ekaterina Anastasia Natalya Ludmila Galina Oksana Yulia Yelena Polina Daria Larisa Olena Fatima Aisha "
        "Ayesha Khadija Zainab Maryam Mariam Leila Yasmin Noor Nour Amina Salma Samira Huda Rania Zeynep Ayşe Fatma "
        "Emine Hatice Elif Merve Esra Özlem Shirin Parisa Nasrin Priya Anjali Pooja Neha Sunita Anita Kavita Lakshmi "
        "Deepa Divya Meera Asha Rekha Shreya Sneha Swati Usha Aishwarya Indira Yuko Keiko Sakura Yoko Akiko Naoko "
        "Haruka Aiko Michiko Mei Ling Xiu Huong Linh Thuy Trang Ngozi Chioma Adaeze Amara Folake Yewande Nomsa Thandiwe "
        "Wanjiru Akosua Abena"
    ),
    ("cyrillic", "m"): (
        "Иван Алексей Дмитрий Сергей Николай Михаил Павел Андрей Александр Владимир Евгений Игорь Олег Юрий Виктор "
        "Константин Максим Антон Артём Артем Роман Денис Кирилл Илья Никита Егор Матвей Тимофей Фёдор Федор Пётр Петр "
        "Григорий Василий Борис Леонид Анатолий Валерий Вячеслав Геннадий Станислав Виталий Вадим Руслан Тимур Даниил "
        "Данила Степан Семён Семен Яков Лев Марк Глеб Аркадий Арсений Богдан Валентин Вениамин Всеволод Герман Давид "
        "Захар Игнат Иннокентий Иосиф Макар Мирослав Назар Платон Прохор Ростислав Святослав Эдуард Ярослав Георгий "
        "Ринат Рустам Ильдар Марат Тарас Микола Олександр Володимир Андрій Сергій Дмитро Василь Петро Михайло Юрій "
        "Олексій Йосип Стефан Никола Драган Зоран Милан Георги Димитър Иво"
    ),
    ("cyrillic", "f"): (
        "Анна Елена Ольга Наталья Мария Ирина Светлана Татьяна Екатерина Анастасия Юлия Дарья Александра Виктория "
        "Ксения Полина София Софья Алина Алиса Вероника Марина Людмила Галина Валентина Надежда Любовь Вера Нина Лариса "
        "Тамара Зоя Раиса Оксана Евгения Валерия Кристина Маргарита Елизавета Варвара Василиса Диана Яна Жанна Инна "
        "Алла Антонина Лидия Клавдия Зинаида Регина Римма Роза Снежана Эльвира Эмма Ульяна Арина Милана Кира Злата "
        "Наталия Лилия Альбина Анжела Ангелина Гульнара Динара Айгуль Олена Наталія Ірина Тетяна Юлія Марія Катерина "
        "Соломія Ганна Іванна Милица Јелена Десислава Иванка"
    ),
}
